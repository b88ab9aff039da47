"""Command line: run one batch job over a data folder and write its result.

    python -m larkspur similar_items --data /data/tables --out /data/out/similar item=50
    python -m larkspur hourly_top_urls --data /data/tables --show k=5

Parameters are ``name=value`` pairs passed to the job as keyword arguments; integers and
decimals are converted, anything else stays text.
"""

from __future__ import annotations

import argparse
import inspect

from larkspur.plans import books, graph, people, posts, purchases, ratings, weather, weblogs
from larkspur.session import build_session

MODULES = [people, weather, purchases, books, ratings, graph, weblogs, posts]


def jobs() -> dict:
    """Every public batch job: functions whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, e.g. top_rated_items")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job}; choose from {', '.join(sorted(available))}")
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = build_session(args.master, app_name=f"larkspur-{args.job}")
    result = available[args.job](spark, args.data, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
