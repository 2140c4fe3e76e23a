"""Run one query or job by name and store its result.

    spark-submit mallpulse/run.py shop_daily_stats /data/warehouse /data/out/shop_daily_stats
    spark-submit mallpulse/run.py shop_scorecard_job /data/warehouse -

The first argument names a query, the second is the folder holding the
warehouse tables, the third is where the result is written as Parquet
(``-`` prints a sample instead; jobs store their own tables anyway).
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from mallpulse.plans import (affinity, audit, customers, hierarchy, jobs, ledger, listings, nightly, outreach, rollups, sales,
                             scorecard, streams)
from mallpulse.session import build_session

MODULES = [sales, scorecard, affinity, customers, audit, rollups, hierarchy, outreach, listings, streams, jobs, ledger, nightly]


def available() -> dict:
    """Every public ``(spark, folder)`` query and job of the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "base_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the warehouse tables")
    parser.add_argument("output", help="Parquet folder for the result, or - to print a sample")
    args = parser.parse_args(argv)
    spark = build_session(f"mallpulse-{args.query}")
    result = registry[args.query](spark, args.folder)
    if args.output == "-":
        result.show(20, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
