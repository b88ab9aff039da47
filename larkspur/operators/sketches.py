"""Heavy hitters with a bounded error, in one pass and bounded memory per task.

Each task keeps a Misra-Gries summary of at most ``k = ceil(1 / eps)`` counters per group:
a batch of items is counted, added to the counters, and whenever more than ``k`` counters
exist the (k+1)-th largest count is subtracted from all of them and non-positive counters
are dropped. Every subtraction removes at least ``k + 1`` times its amount, so the total
subtracted in a task, ``D``, is at most ``N_task / (k + 1)`` and every item's counter
undercounts it by at most ``D``.

Summaries are mergeable (Agarwal et al., "Mergeable Summaries", PODS 2012): the task
summaries are added up with an ordinary Spark aggregation, and so are the ``D`` values.
Reporting ``counter + sum(D)`` gives an estimate ``n <= n_est <= n + eps * N``; any item
with ``n > eps * N`` survives in some summary, so every item with ``n >= 2 * eps * N`` is
reported.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-task summarizer travels with the job by value, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summarize(batches, group_cols, item_col, k):
    counters: dict = {}
    dropped: dict = {}
    totals: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        grouped = pdf.groupby(group_cols, dropna=False, sort=False) if group_cols else [((), pdf)]
        for gkey, part in grouped:
            gkey = gkey if isinstance(gkey, tuple) else (gkey,)
            counts = part[item_col].value_counts(dropna=False)
            current = counters.get(gkey)
            current = counts if current is None else current.add(counts, fill_value=0)
            if len(current) > k:
                cut = current.nlargest(k + 1).iloc[-1]
                current = current[current > cut] - cut
                dropped[gkey] = dropped.get(gkey, 0) + int(cut)
            counters[gkey] = current
            totals[gkey] = totals.get(gkey, 0) + len(part)
    for gkey, current in counters.items():
        rows = pd.DataFrame({item_col: current.index, "count": current.values.astype("int64")})
        for name, value in zip(group_cols, gkey):
            rows[name] = value
        rows["dropped"] = 0
        rows["total"] = 0
        yield rows[[*group_cols, item_col, "count", "dropped", "total"]]
        meta = pd.DataFrame({**{n: [v] for n, v in zip(group_cols, gkey)},
                             item_col: [None], "count": [0],
                             "dropped": [dropped.get(gkey, 0)], "total": [totals[gkey]]})
        yield meta[[*group_cols, item_col, "count", "dropped", "total"]]


def heavy_hitters(df: DataFrame, item_col: str, eps: float, group_cols: list[str] | None = None,
                  est_col: str = "n_est") -> DataFrame:
    """Estimated counts of the frequent values of ``item_col`` per group.

    Returns ``group_cols``, ``item_col`` and ``est_col`` with ``n <= n_est <= n + eps*N``
    (N the group's row count), for every item with ``n_est >= eps*N``; all items with
    ``n >= 2*eps*N`` are among them. ``item_col`` must not be null.
    """
    caller_groups = list(group_cols or [])
    group_cols = caller_groups or ["_all"]
    k = max(1, math.ceil(1.0 / eps))
    src = (df.withColumn("_all", F.lit(0)) if not caller_groups else df)
    src = src.select(*group_cols, item_col).where(F.col(item_col).isNotNull())
    fields = [src.schema[c] for c in group_cols] + [
        T.StructField(item_col, src.schema[item_col].dataType),
        T.StructField("count", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
    summaries = src.mapInPandas(lambda it: _summarize(it, group_cols, item_col, k),
                                T.StructType(fields))
    per_group = (summaries.where(F.col(item_col).isNull())
                 .groupBy(*group_cols)
                 .agg(F.sum("dropped").alias("_d"), F.sum("total").alias("_n")))
    counted = (summaries.where(F.col(item_col).isNotNull())
               .groupBy(*group_cols, item_col).agg(F.sum("count").alias("_c")))
    # per_group has one row per group (hours, or a single row), so this join is cheap.
    return (counted.join(per_group, group_cols)
            .select(*caller_groups, item_col, (F.col("_c") + F.col("_d")).alias(est_col), "_n")
            .where(F.col(est_col) >= F.lit(eps) * F.col("_n"))
            .drop("_n"))
