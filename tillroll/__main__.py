"""Command line: run one query or job over a folder of tables.

    python -m tillroll top_products /data/sales
    python -m tillroll full_refresh /data/sales --store /shared/store
    python -m tillroll daily_metrics /data/sales --out /shared/exports/daily
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import jobs, reads
from tillroll.session import build_session


def available() -> dict:
    """Every runnable query and job by name."""
    out = {}
    for module in (reads, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(runnable))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--store", help="store folder for writing jobs (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tillroll-{args.query}", master=args.master)
    fn = runnable[args.query]
    kwargs = {"store_root": args.store} if args.store and "store_root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
