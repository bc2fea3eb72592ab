"""CLI entry point."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadflow.cli.arguments import build_parser
from roadflow.session import get_spark_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print any DataFrame it returns, or write it as Parquet if ``--output`` is set."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    spark = spark or get_spark_session(f"roadflow {args.command}")
    result = args.run(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
