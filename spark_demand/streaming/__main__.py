"""Command-line entry points of the streaming jobs.

    python -m spark_demand.streaming sales SOURCE_DIR OUTPUT_DIR CHECKPOINT
    python -m spark_demand.streaming orders LINES_DIR TABLES_DIR OUTPUT CHECKPOINT
    python -m spark_demand.streaming requests SOURCE_DIR OUTPUT_DIR CHECKPOINT

Each run processes every file available now and stops; rerunning with the same checkpoint
resumes where the previous run ended.
"""

from __future__ import annotations

import argparse

from spark_demand.session import build_session
from spark_demand.streaming import order_demand, request_intake, sales_validation


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="streaming intake jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    sales = sub.add_parser("sales", help="validate raw sales lines, quarantine rejects")
    for name in ("source_dir", "output_dir", "checkpoint"):
        sales.add_argument(name)
    orders = sub.add_parser("orders", help="maintain daily ordered quantity per product")
    for name in ("lines_dir", "tables_dir", "output", "checkpoint"):
        orders.add_argument(name)
    requests = sub.add_parser("requests", help="parse forecast requests once per request id")
    for name in ("source_dir", "output_dir", "checkpoint"):
        requests.add_argument(name)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "sales":
        sales_validation.run_sales_validation(spark, args.source_dir, args.output_dir, args.checkpoint)
    elif args.job == "orders":
        order_demand.run_order_demand(spark, args.lines_dir, args.tables_dir, args.output, args.checkpoint)
    else:
        request_intake.run_request_intake(spark, args.source_dir, args.output_dir, args.checkpoint)


if __name__ == "__main__":
    main()
