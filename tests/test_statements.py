"""Versions, corrections and faults of statement uploads, and rules that belong to accounts.

The statements, accounts and projects below are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.uploads import judge_uploads, rejected_of, tagged_of
from kassenbuch.operators.upsert import add_uploads, current_ledger, ledger_versions
from kassenbuch.plans.analytics import counterparty_entity_clusters
from tests.test_uploads import GOLDEN, HEADER, RULES, export, uploads

SOLAR = "02.01.2024;02.01.2024;Desk;Transfer;Solar Roofs;9,00;EUR;-5,00;EUR"
WIND = "03.01.2024;03.01.2024;Desk;Transfer;Wind Farm II;9,00;EUR;7,00;EUR"
BOTH = "04.01.2024;04.01.2024;Solar Roofs;Transfer;Wind Farm II;9,00;EUR;7,00;EUR"
SHOP = "05.01.2024;05.01.2024;Shop;Card;;9,00;EUR;-1,00;EUR"
BAD = "06.01.2024;06.01.2024;Shop;Card;x;9,00;EUR;one;EUR"
TORN = '07.01.2024;"a"b;Shop'


def file(*lines):
    return export([HEADER, *lines])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_thousands_of_rules_judge_uploads_like_the_few_that_hit(spark):
    files = uploads(spark, [file(*GOLDEN), file(BOTH, SOLAR), file(SHOP), file(BAD, BOTH), file(), b"no header"])
    many = RULES + [(f"Other {i}", f"never-{i}-seen") for i in range(2100)]
    few, all_rules = (AliasRules.load(spark.createDataFrame(r, "project string, alias string")) for r in (RULES, many))
    assert few.inline is not None and all_rules.inline is None
    a, b = judge_uploads(files, few), judge_uploads(files, all_rules)
    assert a.columns == b.columns
    assert rows(tagged_of(a)) == rows(tagged_of(b)) != []
    assert rows(rejected_of(a)) == rows(rejected_of(b))
    columns = ["file_id", "ambiguous", "bad_money", "reason"]
    assert rows(a.select(*columns)) == rows(b.select(*columns))


def test_versions_end_with_the_next_accepted_upload(spark, workdir):
    files = uploads(spark, [file(SOLAR), file(BOTH), file(SHOP), file(WIND)]).withColumn("file_name", F.lit("a.csv"))
    judged = judge_uploads(files, AliasRules.load(spark.createDataFrame(RULES, "project string, alias string")))
    at = [dt.datetime(2024, 8, 1, h) for h in range(4)]
    for n, batches in enumerate([[[1, 2, 3, 4]], [[4], [1, 3], [1, 2]]]):
        table = f"{workdir}/history-{n}"
        for ids in batches:
            add_uploads(table, judged.where(F.col("file_id").isin(ids)))
        versions = ledger_versions(spark, table)
        # The second upload is rejected; the third has no ledger rows but ends the first.
        assert rows(versions.select("file_id", "valid_from", "valid_to")) == [(1, at[0], at[2]), (4, at[3], None)]
        current = current_ledger(spark, table)
        assert rows(versions.where("valid_to is null").select(*current.columns)) == rows(current)


def test_spellings_of_one_counterparty_form_a_cluster(spark, workdir):
    records = [
        (1, 1, 7, "Müller GmbH"), (1, 1, 7, "Müller GmbH"), (1, 2, 8, "Müller GmbH"), (1, 3, 7, "MUELLER"),
        (1, 4, 9, "Shop"), (1, 5, 9, "Shop"), (1, 6, 9, None), (1, 7, 9, "GmbH"), (1, 8, 9, " AG"),
    ]
    table = spark.createDataFrame(records, "file_id long, line_no int, account_id long, counterparty string")
    table.write.parquet(f"{workdir}/statement_rows.parquet")
    assert rows(counterparty_entity_clusters(spark, workdir)) == [("mueller", ["MUELLER", "Müller GmbH"], 3, 2)]
