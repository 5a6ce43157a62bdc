"""Command line: run a job or a named query, for use with ``spark-submit`` or ``python -m stratus``.

    python -m stratus query decade_trend /data/tables            # show a query's rows
    python -m stratus query top_words /data/tables --out /data/out/top_words
    python -m stratus catalog-analysis s3a://bucket/catalog/     # the whole catalogue analysis
    python -m stratus trend s3a://bucket/catalog/                # the timed cold trend query
    python -m stratus word-count s3a://bucket/text/              # the ten most frequent words
"""

from __future__ import annotations

import argparse
import logging
import sys

from stratus.plans import catalog, jobs, learning, metrics, requests, staging, streams, text
from stratus.session import build_session

_MODULES = (catalog, text, requests, metrics, learning, staging, streams)


def find_query(name: str):
    """The query function ``name`` from the plans modules."""
    for module in _MODULES:
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_"):
            return query
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one command; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; taken from spark-submit when omitted")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a query over a folder of tables")
    q.add_argument("name")
    q.add_argument("source_dir")
    q.add_argument("--out", help="write the rows as Parquet here instead of showing them")
    q.add_argument("--rows", type=int, default=50)
    helps = {
        "catalog-analysis": "type, profile, clean and answer the catalogue questions from a CSV folder",
        "trend": "time the cold per-decade trend query over a catalogue CSV folder",
        "word-count": "the ten most frequent words of a text folder",
    }
    for command, text in helps.items():
        sub.add_parser(command, help=text).add_argument("path")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    owned = spark is None
    spark = spark or build_session(args.master)
    if args.command == "query":
        df = find_query(args.name)(spark, args.source_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            rows = df.take(args.rows + 1)
            spark.createDataFrame(rows[: args.rows], df.schema).show(args.rows, truncate=False)
            if len(rows) > args.rows:
                print(f"There are more than these {args.rows} rows; --rows shows more, --out writes all.")
    elif args.command == "catalog-analysis":
        report = jobs.catalog_analysis_job(spark, args.path)
        for name, rows in report.answers.items():
            print(f"== {name}")
            for row in rows:
                print("  ", tuple(row))
        print(f"decade mean on the kept rated table: {report.decade_mean_seconds:.3f} s")
        report.release()
    elif args.command == "trend":
        rows, seconds = jobs.timed_trend_from_csv(spark, args.path)
        for row in rows:
            print(tuple(row))
        print(f"read and aggregate: {seconds:.3f} s")
    elif args.command == "word-count":
        for row in jobs.word_count_job(spark, args.path):
            print(tuple(row))
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
