"""Landed-row jobs against their DuckDB reference SQL, on the smallest data folder."""

import os

import pytest

from kassenbuch.plans import landed
from kassenbuch.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duck_rows, duckdb_for, normalized, spark_rows

JOBS = {name: getattr(landed, name) for name in ORACLE_SQL}


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, tables, name):
    df = JOBS[name](spark, tables)
    got = normalized(spark_rows(df))
    want = normalized(duck_rows(duckdb_for(tables), ORACLE_SQL[name], df.columns))
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def odd_tables(data_root, tmp_path_factory):
    """The odd tables (nulls, repeated rows and keys) with a rule table that has no blank
    alias, so that the matching jobs run on the odd rows too."""
    folder = tmp_path_factory.mktemp("odd-with-rules")
    odd = os.path.join(data_root, "odd")
    for name in os.listdir(odd):
        if name != "project_rules.parquet":
            os.symlink(os.path.join(odd, name), folder / name)
    os.symlink(os.path.join(data_root, "sf0.01", "project_rules.parquet"), folder / "project_rules.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows_match_reference_sql(spark, odd_tables, name):
    df = JOBS[name](spark, odd_tables)
    got = normalized(spark_rows(df))
    want = normalized(duck_rows(duckdb_for(odd_tables), ORACLE_SQL[name], df.columns))
    assert got == want, diff(got, want)


def test_blank_alias_fails_the_job(spark, data_root):
    with pytest.raises(Exception, match="NULL or blank alias"):
        landed.landed_ledger(spark, os.path.join(data_root, "odd")).collect()
