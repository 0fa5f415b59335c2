"""Command line: build the investment ledger or report from statement export files.

    python -m kassenbuch ledger --input 'exports/*.csv' --rules rules.csv [--output out.csv]
    python -m kassenbuch report --input 'exports/*.csv' --rules rules.csv
    python -m kassenbuch landed-reports --tables /data/bank --output /warehouse/reports

``landed-reports`` reads the landed statement rows, rules and accounts from a folder of
Parquet tables and writes the landed ledger with all its reports. The rule table is a CSV file with a header holding ``project`` and ``alias`` columns, or a
Parquet table with those columns. Rejected uploads are listed on standard error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import returns_report
from kassenbuch.operators.uploads import judge_uploads, rejected_of, tagged_of
from kassenbuch.plans.reports import publish_landed_reports
from kassenbuch.plans.uploads import run_investment_ledger
from kassenbuch.sources.uploads import uploads_from_paths


def _rules(spark: SparkSession, path: str):
    if path.endswith(".csv"):
        return spark.read.option("header", "true").csv(path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kassenbuch", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["ledger", "report", "landed-reports"])
    parser.add_argument("--input", action="append", help="statement file, folder or glob")
    parser.add_argument("--rules", help="rule table (CSV with header, or Parquet)")
    parser.add_argument("--tables", help="folder of Parquet tables (landed-reports)")
    parser.add_argument("--output", default="out.csv", help="ledger CSV file or report folder")
    parser.add_argument("--parts", action="store_true", help="write a folder of part files")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("kassenbuch").getOrCreate()
    if args.command == "landed-reports":
        if not args.tables:
            parser.error("landed-reports needs --tables")
        written = publish_landed_reports(spark, args.tables, args.output)
        for row in written["landed_rejected"].collect():
            print(f"rejected landed file {row.file_id}: {row.reason}", file=sys.stderr)
        return 0
    if not args.input or not args.rules:
        parser.error(f"{args.command} needs --input and --rules")
    rules = _rules(spark, args.rules)
    if args.command == "ledger":
        _, rejected = run_investment_ledger(
            spark, args.input, rules, args.output, single_file=not args.parts, overwrite=args.overwrite
        )
    else:
        judged = judge_uploads(uploads_from_paths(spark, args.input), AliasRules.load(rules))
        returns_report(tagged_of(judged), ["project"]).orderBy("project").show(truncate=False)
        rejected = rejected_of(judged)
    for row in rejected.collect():
        print(f"rejected {row.file_name}: {row.reason}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
