"""Run a corpus query from the command line: ``python -m tallyhouse.llm QUERY --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

QUERIES = (
    queries.predicted_languages,
    queries.line_quality,
    queries.documents_without_boilerplate,
    queries.near_duplicate_classes,
    queries.mixed_documents,
    queries.tokens_by_context_limit,
    queries.stored_token_ids,
    queries.packed_pieces,
    queries.packed_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet or conversations.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
