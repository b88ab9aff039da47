"""Personal data in texts: exact formats, and look-alikes that boosted trees select.

Mail addresses, IP addresses, card and phone numbers in their standard formats are always
reported. Generators with high recall also propose everything that looks like a number or an
address, overlapping or not. Gradient-boosted trees learn from the format and the context of
those proposals which of them are like confirmed data. The trees become Spark expressions, so
that scoring is part of a projection. Proposals above a threshold, which is calibrated on rows
that the trees have not seen, are reported as well."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents, stored
from larkspur.llm.text import find_spans, join_intervals, span_list

PRECISION = 0.95  # share of confirmed data above the threshold
BASE = ["email", "ip", "card", "phone"]

# No pattern repeats a group, as Java would need stack space for each repetition. Where a format
# does so (labels of a host name, groups of digits), characters that cannot be inside a match are
# first replaced by ones that end it, which keeps all places.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.)[A-Za-z0-9.-]++", r"\.(?![A-Za-z0-9-])", "_")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = (r"[0-9][0-9 -]++", r"(?<![0-9])[ -]|[ -](?![0-9])", "x")
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# High-recall proposals: kind and pattern.
PROPOSALS = [
    ("number", r"[+(]?[0-9][0-9 ().+/-]{5,}[0-9]"),
    ("address", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9.-]++(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]++)?"),
]
CUES = r"(?i)(?:phone|tel|fax|mobile|call|mail|contact|card|visa|ssn|account|iban|address)[^\n]{0,15}$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _base_spans(text: Column) -> dict[str, Column]:
    def n_digits(s: Column, low: int, high: int) -> Column:
        return F.length(_digits(s["match"])).between(low, high)

    def where(has: str, spans: Column) -> Column:  # most texts have no such character
        return F.when(F.contains(text, F.lit(has)), spans).otherwise(F.array())

    def part_fits(part: Column) -> Column:
        return F.coalesce(part.try_cast("int"), F.lit(256)) <= 255

    email, card = (find_spans(F.regexp_replace(text, cut, F.lit(by)), pattern) for pattern, cut, by in (EMAIL, CARD))
    return {
        "email": where("@", email),
        "ip": F.filter(find_spans(text, IP), lambda s: F.forall(F.split(s["match"], r"\."), part_fits)),
        "card": F.filter(card, lambda s: n_digits(s, 12, 19) & F.call_function("luhn_check", _digits(s["match"]))),
        "phone": where("+", F.filter(find_spans(text, PHONE), lambda s: n_digits(s, 9, 15))),
    }


def _features(s: Column, kind: str) -> Column:
    """Format and context of one proposal, as array<double>."""
    match, digits = s["match"], F.length(_digits(s["match"]))
    return F.array(*(value.cast("double") for value in (
        F.lit(kind == "address"), F.length(match), digits, digits / F.length(match),
        F.length(F.regexp_replace(match, "[^ ().+/-]", "")), F.length(F.regexp_replace(match, r"[^.]", "")),
        match.startswith("+"), F.contains(match, F.lit("(")), match.rlike("[0-9]{10}"), F.contains(match, F.lit("@")),
        match.rlike(r"\.[A-Za-z]{2,}$"), s["before"].rlike(CUES), s["before"].rlike(r"[\w=:/]$"))))


def _proposed(kind: str) -> Column:
    return join_intervals(F.col("_base"), lambda meets: F.transform(f"_{kind}", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), _features(s, kind).alias("features"),
        meets(s["start"], s["end"]).alias("known"))))


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` (text, any other columns) without text, but with an array of spans per base kind
    (``_email`` and so on) and ``_proposals``, whose ``known`` tells if one meets a base span."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumns({f"_{kind}": spans for kind, spans in _base_spans(text).items()}
                            | {f"_{kind}": find_spans(text, pattern) for kind, pattern in PROPOSALS}).drop("text")
    docs = docs.withColumn("_base", F.concat(*(F.col(f"_{kind}") for kind in BASE)))
    proposals = [_proposed(kind) for kind, _ in PROPOSALS]
    return docs.withColumn("_proposals", F.concat(*proposals)).drop("_base", *(f"_{kind}" for kind, _ in PROPOSALS))


def _compiled(node) -> Callable[[Column], Column]:
    """A decision tree of the model as an expression over the array of features."""
    if node.subtreeDepth() == 0:
        value = node.prediction()
        return lambda features: F.lit(value)
    low, high, split = _compiled(node.leftChild()), _compiled(node.rightChild()), node.split()
    index, limit = split.featureIndex(), split.threshold()
    return lambda features: F.when(features[index] <= limit, low(features)).otherwise(high(features))


def fit_score(proposals: DataFrame) -> tuple[Callable[[Column], Column], float] | None:
    """Learn from proposals (features, known): the score as an expression, and its threshold. None
    if there is nothing to tell apart, or no threshold is precise enough.

    All proposals count: those with the same features are one row, weighted by their number. The trees
    learn from one half of these rows, and the threshold comes from the other."""
    rows = stored(proposals.groupBy("features", F.col("known").cast("double").alias("label"))
                  .agg(F.count("*").cast("double").alias("weight")), "pii").withColumn("vector", array_to_vector("features"))
    half = F.pmod(F.xxhash64("features"), F.lit(2))
    train = rows.where(half == 0)
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, seed=1,
                          checkpointInterval=-1).fit(train)
    trees = [(weight, _compiled(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees)]

    def score(features: Column) -> Column:
        return sum((tree(features) * weight for weight, tree in trees), F.lit(0.0))

    steps = (rows.where(half == 1).groupBy(F.floor(score(F.col("features")) * 20).alias("step"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("known"), F.sum("weight").alias("all")).orderBy(F.desc("step")).collect())
    known = total = 0
    threshold = None
    for row in steps:  # the scores are cut into a few dozen steps
        known, total = known + row["known"], total + row["all"]
        if known >= PRECISION * total:
            threshold = row["step"] / 20
    return None if threshold is None else (score, threshold)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers of the base kinds, a digest of their places, and
    the places of all spans as ``kind:start:end`` in code points. A null text is empty."""
    found = stored(propose(documents(spark, data_dir).select("doc_id", "text")), "pii")
    fitted = fit_score(found.select(F.inline("_proposals")))
    score, threshold = fitted or (lambda features: F.lit(0.0), 1.0)
    found = found.withColumn("_more", F.filter(
        "_proposals", lambda s: ~s["known"] & (score(s["features"]) >= threshold)))

    def listed(spans: str, rank: int, kind: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), kind(s).alias("kind"), s["end"].alias("end")))

    base = F.concat(*(listed(f"_{kind}", rank, lambda s, k=kind: F.lit(k)) for rank, kind in enumerate(BASE)))
    return found.select(
        "doc_id", *(F.size(f"_{kind}").cast("bigint").alias(f"n_{kind}") for kind in BASE),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.concat(base, listed("_more", len(BASE), lambda s: s["kind"]))).alias("spans"))
