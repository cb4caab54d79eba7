"""Command line: list the jobs, or run one over a folder of Parquet tables.

    python -m tablesight list
    python -m tablesight run kpi_table --tables /data/tables [--out /data/out/kpis] [--show 20]
"""

from __future__ import annotations

import argparse

from tablesight.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablesight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:24s} {doc[0] if doc else ''}")
        return

    from tablesight.session import get_spark

    spark = get_spark(args.master)
    df = jobs()[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
