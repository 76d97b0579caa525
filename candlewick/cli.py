"""Enrich a named dataset of price bars and save it as the result table."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from candlewick.indicators.catalogue import Entry
from candlewick.jobs.enrichment import EnrichmentJob
from candlewick.settings import IncompleteSettings, Settings
from candlewick.sinks.database import IfExists


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print its report as JSON. Returns 0, or 1 if the dataset is not found."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_environment(
            database=args.database,
            table=args.table,
            local_root=args.local_root,
            store_root=args.store_root,
        )
    except IncompleteSettings as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"candlewick {args.dataset}").getOrCreate()
    options = {
        name: vars(args)[name] for name in ("catalogue", "key", "order", "prefix")
    }
    report = EnrichmentJob(spark, settings).run(args.dataset, args.if_exists, **options)
    summary = report.summary._asdict() if report.summary else None
    print(json.dumps(asdict(report) | {"summary": summary}, default=str))
    return 0 if report.status == "success" else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    parser.add_argument("dataset", help="the dataset's name, without extension")
    parser.add_argument("--local-root", help="where to look first (default: data)")
    parser.add_argument(
        "--store-root", help="where to look next (default: s3a://$S3_BUCKET)"
    )
    parser.add_argument(
        "--database", help="a JDBC URL or a folder (default: from $PG_*)"
    )
    parser.add_argument("--table", help="the result table (default: bar_indicators)")
    parser.add_argument("--if-exists", choices=get_args(IfExists), default="replace")
    parser.add_argument(
        "--catalogue", type=_read_catalogue, help="a JSON file of entries"
    )
    parser.add_argument(
        "--key", help="the column that identifies a series (default: the ticker)"
    )
    parser.add_argument("--order", nargs="+", help="the columns that order a series")
    parser.add_argument(
        "--prefix", default="", help="goes before each indicator column's name"
    )
    return parser


def _read_catalogue(path: str) -> list[Entry]:
    try:
        return [Entry(**entry) for entry in json.loads(Path(path).read_text())]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
