"""Command line: run a refresh or write one report.

    python -m ledgerflow batch-refresh --data FEEDS --out TABLES [--as-of 2026-01-01T00:00:00Z]
    python -m ledgerflow full-refresh --data FEEDS --out TABLES
    python -m ledgerflow incremental-refresh --customers DIR --accounts DIR --transactions DIR --out TABLES
    python -m ledgerflow report NAME --data FEEDS --out PATH
    python -m ledgerflow ingest --landing DIR --feed accounts --out RAW

The Spark session comes from the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerflow import queries
from ledgerflow.plans import refresh
from ledgerflow.functions.timeutil import as_instant
from ledgerflow.session import build_session
from ledgerflow.streaming import ingest


def _reports() -> dict:
    return {n: f for n, f in inspect.getmembers(queries, inspect.isfunction)
            if f.__module__ == queries.__name__ and not n.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("batch-refresh", "full-refresh"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--as-of")
        p.add_argument("--register", action="store_true", help="register tables in the catalog")
    p = sub.add_parser("incremental-refresh")
    for feed in ("customers", "accounts", "transactions"):
        p.add_argument(f"--{feed}", required=True, help=f"folder the {feed} change stream lands in")
    p.add_argument("--out", required=True)
    p.add_argument("--as-of")
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True, help="folder the feed's JSON change files land in")
    p.add_argument("--feed", required=True, choices=["customers", "accounts", "transactions"])
    p.add_argument("--out", required=True)
    p.add_argument("--as-of")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(_reports()))
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of")
    args = parser.parse_args(argv)

    spark = build_session(f"ledgerflow {args.command}")
    if args.command == "batch-refresh":
        result = refresh.batch_refresh(spark, args.data, args.out, args.as_of, register=args.register)
    elif args.command == "full-refresh":
        result = refresh.full_refresh(spark, args.data, args.out, args.as_of, register=args.register)
    elif args.command == "incremental-refresh":
        result = refresh.incremental_refresh(spark, {"customer_feed": args.customers, "account_feed": args.accounts,
                                                     "transaction_feed": args.transactions}, args.out, args.as_of)
    elif args.command == "ingest":
        layout = ingest.run_file_ingest(spark, args.landing, args.feed, args.out, as_instant(args.as_of))
        ingest.read_raw(spark, layout).groupBy("_file_name").count().show(truncate=False)
        return
    else:
        _reports()[args.name](spark, args.data, args.as_of).write.mode("overwrite").parquet(args.out)
        return
    result.show(truncate=False)


if __name__ == "__main__":
    main()
