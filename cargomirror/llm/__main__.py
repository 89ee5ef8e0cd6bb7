"""Apply one corpus operator to a corpus folder and store its report as a Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cargomirror.llm import queries
from cargomirror.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_phrases,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.personal_data_findings,
    queries.secret_findings,
    queries.shard_manifest,
    queries.packing_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in the arguments. Fail without overwriting if the output folder already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m cargomirror.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "corpus",
            help="folder with documents.parquet, labels.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
