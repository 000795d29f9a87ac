"""Run a corpus query: ``python -m deskgauge.llm NAME --data FOLDER --output FOLDER``."""

import argparse

from deskgauge.cli import discover_queries
from deskgauge.session import build_session


def main() -> None:
    """Write a query's result as Parquet to a folder that does not exist yet."""
    queries = discover_queries("llm")
    parser = argparse.ArgumentParser(prog="deskgauge.llm", description=main.__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    parser.add_argument("--output", required=True, metavar="FOLDER")
    args = parser.parse_args()
    spark = build_session(f"deskgauge-{args.name}")
    queries[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
