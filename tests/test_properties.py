"""Generated inputs checked against direct Python statements of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kassenbuch.functions import match_key, money_text_valid, parse_dotted_date, parse_money
from kassenbuch.operators.matching import AliasRules, with_candidates, with_match_keys
from kassenbuch.operators.uploads import judge_uploads

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def money_by_hand(text):
    """(value, valid) of a German money text, written out directly."""
    if text is None or not re.match(r"-?\.*,?[0-9]", text):
        return None, False
    m = re.match(r"-?[0-9.]*(,[0-9]*)?(E-?[0-9]+)?", text)
    number = m.group(0).replace(".", "").replace(",", ".")
    try:
        value = Decimal(number).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None, True
    if abs(value) > Decimal("9999999.99"):
        return None, True
    return value, True


def date_by_hand(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", text):
        return None
    d, m, y = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


money_texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789.,-+E €EUR", max_size=14),
        st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,3},[0-9]{2}", fullmatch=True),
        st.from_regex(r"-?[0-9]{0,8}(,[0-9]{0,4})?(E-?[0-9]{1,2})?", fullmatch=True),
    ),
    min_size=200,
    max_size=400,
)


@SETTINGS
@given(texts=money_texts)
def test_money_matches_hand_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_money("t").alias("v"), money_text_valid("t").alias("ok")).collect()
    for r in got:
        assert (r.v, r.ok) == money_by_hand(r.t), r.t


date_texts = st.lists(
    st.one_of(
        st.none(),
        st.from_regex(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2,4}", fullmatch=True),
        st.dates(min_value=dt.date(1900, 1, 1)).map(lambda d: d.strftime("%d.%m.%Y")),
        st.text(alphabet="0123456789.- ", max_size=12),
    ),
    min_size=200,
    max_size=400,
)


@SETTINGS
@given(texts=date_texts)
def test_dates_match_hand_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_dotted_date("t").alias("d")).collect():
        assert r.d == date_by_hand(r.t), r.t


WORDS = ["Nordwind", "II", "III", "Solar", "52318", "9", "eG", "Gmbh", " ", "\t", " ", "ä", "Ä", "x", ","]
texts = st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=8).map("".join))
aliases = st.lists(st.sampled_from(WORDS[:9]), min_size=1, max_size=3).map("".join).filter(lambda a: a.strip(" "))


@SETTINGS
@given(
    records=st.lists(st.tuples(texts, texts), min_size=50, max_size=120),
    rules=st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3"]), aliases), min_size=1, max_size=8),
    inline=st.booleans(),
)
def test_candidates_match_hand_rules(spark, records, rules, inline):
    def key(t):
        return (t or "").replace(" ", "").lower()

    rows = [(1, i, cp, memo) for i, (cp, memo) in enumerate(records)]
    df = with_match_keys(spark.createDataFrame(rows, "file_id bigint, line_no int, counterparty string, memo string"))
    loaded = AliasRules.load(
        spark.createDataFrame(rules, "project string, alias string"), max_inline=1000 if inline else 0
    )
    got = {r.line_no: r.candidates for r in with_candidates(df, loaded).collect()}
    for i, (cp, memo) in enumerate(records):
        want = sorted({p for p, a in rules if key(a) in key(cp) or key(a) in key(memo)})
        assert got[i] == want, (cp, memo)


def test_match_key_hand_rule(spark):
    samples = ["Grüne Wärme eG", "A B", "TAB\tX", "  lead", None, "ÄÖÜß"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.k for r in df.select(match_key("t").alias("k")).collect()]
    assert got == [(s or "").replace(" ", "").lower() for s in samples]


def test_upload_judging_does_not_shuffle(spark):
    files = spark.createDataFrame(
        [(1, 1, "a.csv", dt.datetime(2024, 1, 1), bytearray(b"x\n" * 20))],
        "file_id bigint, account_id bigint, file_name string, uploaded_at timestamp_ntz, content binary",
    )
    rules = AliasRules.load(spark.createDataFrame([("P", "alias")], "project string, alias string"))
    plan = judge_uploads(files, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
