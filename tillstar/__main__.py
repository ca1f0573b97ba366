"""Load a folder of sales workbooks into the six tables behind the dashboard."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from tillstar.functions.dates import REPORTING_DATE
from tillstar.plans.intake import load_workbooks
from tillstar.plans.star import StarLoad, new_run_id
from tillstar.session import build_session
from tillstar.sinks.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument(
        "folder", help="folder of xlsx files with a Sales and a Product sheet"
    )
    parser.add_argument("target", help="folder that holds the tables")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=REPORTING_DATE,
        help="reporting date",
    )
    parser.add_argument(
        "--run-id", default=new_run_id(), help="give a stopped run's id to resume it"
    )
    parser.add_argument(
        "--all-columns",
        action="store_true",
        help="also keep undeclared columns, as text",
    )
    parser.add_argument(
        "--export",
        action="store_true",
        help="also append the tables to the SQL warehouse",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    warehouse = Warehouse.from_session(spark) if args.export else None
    logging.getLogger("tillstar").info("starting run %s", args.run_id)
    row_counts = load_workbooks(
        spark,
        args.folder,
        args.target,
        args.as_of,
        args.run_id,
        further_columns=args.all_columns,
    )
    if warehouse:
        StarLoad(spark, args.target, run_id=args.run_id).export(warehouse)
    print(json.dumps(row_counts))


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    main()
