"""Parse and judge whole statement uploads, one upload per row.

An upload row holds the complete export. Decoding, line splitting, header detection,
field splitting, binding by header name, money validation and project matching all run
as array expressions inside that row, so judging an upload needs no shuffle and an
upload is accepted or rejected as a unit. Record rows are produced by exploding the
arrays only at the end.

Dialect of the bank export: lines end at CRLF, CR or LF; fields are separated by ``;``;
a field starting with ``"`` is quoted up to the next single ``"`` and ``""`` inside it
stands for one ``"``; an empty field, quoted or not, is NULL; whitespace is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.format import DEFAULT_FORMAT, RECORD_COLUMNS, StatementFormat
from kassenbuch.functions import match_key, money_text_valid, parse_dotted_date, parse_money
from kassenbuch.functions.binding import let
from kassenbuch.operators.matching import AliasRules, candidates_col, empty_candidates, ngram_hits
from kassenbuch.session import materialize

# One field: a quoted field with doubled inner quotes, or a run without quotes and ';'.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
WELL_FORMED = r"\A" + FIELD + "(?:;" + FIELD + r")*+\z"
FIELD_AFTER_SEPARATOR = ";(" + FIELD + ")"
LINE_END = r"\r\n|\r|\n"
BLANK = r"\A\s*\z"

# Rejection reasons of an upload, in the order they are checked.
REASONS = ("no_header", "missing_column", "malformed_record", "bad_money", "ambiguous_match")


def split_fields(line: Column) -> Column:
    """Field values of a line in order; quotes removed, ``""`` unescaped, empty as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_AFTER_SEPARATOR), 1)

    def value(f: Column) -> Column:
        unquoted = F.when(
            f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f)
        return F.nullif(unquoted, F.lit(""))

    return F.transform(raw, value)


def _is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


def _numbered_body(text: Column, fmt: StatementFormat) -> Column:
    lines = F.split(F.regexp_replace(text, r"(\r\n|\r|\n)\z", ""), LINE_END, -1)
    numbered = F.transform(
        lines, lambda l, i: F.struct((i + 1).cast("int").alias("line_no"), l.alias("line"))
    )
    return F.filter(numbered, lambda x: x["line_no"] > fmt.skip_lines)


def _line_end(text: Column) -> Column:
    return (
        F.when(F.locate("\r\n", text) > 0, "crlf")
        .when(F.locate("\r", text) > 0, "cr")
        .when(F.locate("\n", text) > 0, "lf")
        .otherwise("none")
    )


def with_lines(uploads: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Add ``line_end`` and ``body``: the lines after the preamble as
    ``ARRAY<STRUCT<line_no INT, line STRING>>``, numbered from 1 at the file's start."""
    parsed = let(
        F.decode("content", fmt.charset),
        lambda text: F.struct(
            _line_end(text).alias("line_end"), _numbered_body(text, fmt).alias("body")
        ),
    )
    return uploads.withColumn("_p", parsed).select(*uploads.columns, "_p.line_end", "_p.body")


def _split_record(x: Column) -> Column:
    return F.struct(
        x["line_no"].alias("line_no"),
        x["line"].rlike(WELL_FORMED).alias("ok"),
        split_fields(x["line"]).alias("fields"),
    )


def _judge(text: Column, rules: AliasRules | None, fmt: StatementFormat) -> Column:
    """The verdict struct of one upload's decoded text."""
    names = fmt.named_columns()
    currency = fmt.currency.lower()

    def with_body(body: Column) -> Column:
        first = F.get(F.filter(body, lambda x: ~_is_blank(x["line"])), 0)["line"]
        return let(first, lambda header: with_header(body, header))

    def with_header(body: Column, header: Column) -> Column:
        return let(split_fields(header), lambda hf: with_fields(body, header, hf))

    def with_fields(body: Column, header: Column, hf: Column) -> Column:
        lower_fields = F.transform(hf, lambda f: F.lower(f))
        pos = F.struct(
            *[
                F.array_position(lower_fields, F.lit(name.lower())).cast("int").alias(out)
                for out, name in names.items()
            ],
            F.coalesce(
                (F.get(lower_fields, fmt.balance_currency_pos) == F.lit(currency))
                & (F.get(lower_fields, fmt.amount_currency_pos) == F.lit(currency)),
                F.lit(False),
            ).alias("currency_ok"),
        )
        return let(pos, lambda p: with_positions(body, header, hf, p))

    def with_positions(body: Column, header: Column, hf: Column, p: Column) -> Column:
        binds = header.isNotNull() & p["currency_ok"]
        for out in names:
            binds = binds & (p[out] > 0)
        lines = F.filter(body, lambda x: ~_is_blank(x["line"]) & (x["line"] != header))
        split = F.when(header.isNotNull(), F.transform(lines, _split_record))

        def bind(r: Column) -> Column:
            fields = r["fields"]
            bound = {k: F.get(fields, p[k] - 1) for k in names}
            bound["balance_currency"] = F.get(fields, fmt.balance_currency_pos)
            bound["amount_currency"] = F.get(fields, fmt.amount_currency_pos)
            return F.struct(
                r["line_no"].alias("line_no"),
                r["ok"].alias("ok"),
                fields.alias("fields"),
                *[bound[c].alias(c) for c in RECORD_COLUMNS],
                match_key(bound["counterparty"]).alias("counterparty_key"),
                match_key(bound["memo"]).alias("memo_key"),
            )

        return let(
            F.transform(split, bind),
            lambda recs: with_records(body, header, hf, binds, recs),
        )

    def with_records(body, header, hf, binds, recs) -> Column:
        if rules is not None:
            recs_c = F.transform(
                recs,
                lambda r: r.withField(
                    "candidates", candidates_col(rules, r["counterparty_key"], r["memo_key"])
                ),
            )
        else:
            recs_c = F.transform(
                recs, lambda r: r.withField("candidates", F.lit(None).cast("array<string>"))
            )
        return let(recs_c, lambda rc: verdict(body, header, hf, binds, rc))

    def verdict(body, header, hf, binds, recs) -> Column:
        n = F.size(hf)
        well_formed = F.when(
            header.isNotNull(),
            ~F.exists(recs, lambda r: ~r["ok"] | (F.size(r["fields"]) != n)),
        )
        bad_money = F.when(
            binds,
            F.exists(
                recs, lambda r: ~money_text_valid(r["balance"]) | ~money_text_valid(r["amount"])
            ),
        )
        if rules is not None:
            ambiguous = F.when(binds, F.exists(recs, lambda r: F.size(r["candidates"]) >= 2))
        else:
            ambiguous = F.lit(None).cast("boolean")
        reason = (
            F.when(header.isNull(), "no_header")
            .when(~binds, "missing_column")
            .when(~well_formed, "malformed_record")
            .when(bad_money, "bad_money")
            .when(ambiguous, "ambiguous_match")
        )
        return F.struct(
            _line_end(text).alias("line_end"),
            body.alias("body"),
            header.alias("header"),
            hf.alias("header_fields"),
            binds.alias("binds_all"),
            recs.alias("records"),
            well_formed.alias("well_formed"),
            bad_money.alias("bad_money"),
            ambiguous.alias("ambiguous"),
            reason.alias("reason"),
        )

    return let(_numbered_body(text, fmt), with_body)


VERDICT_COLUMNS = [
    "line_end",
    "body",
    "header",
    "header_fields",
    "binds_all",
    "records",
    "well_formed",
    "bad_money",
    "ambiguous",
    "reason",
]


def judge_uploads(
    uploads: DataFrame, rules: AliasRules | None, fmt: StatementFormat = DEFAULT_FORMAT
) -> DataFrame:
    """One row per upload with its parse, binding, records and verdict.

    Added columns: ``line_end``, ``body``, ``header``, ``header_fields``, ``binds_all``,
    ``records`` (``ARRAY<STRUCT<line_no, ok, fields, nine bound texts, keys,
    candidates>>``), ``well_formed``, ``bad_money``, ``ambiguous`` and ``reason`` (NULL
    when accepted). With ``rules=None`` no project is matched and ``ambiguous`` is NULL.
    ``content`` is dropped. A rule table too large to compile is joined to the records.
    """
    if rules is not None and rules.inline is None:
        return match_judged(judge_uploads(uploads, None, fmt), rules.keys)
    keep = [c for c in uploads.columns if c != "content"]
    verdict = let(F.decode("content", fmt.charset), lambda text: _judge(text, rules, fmt))
    judged = uploads.select(*keep, verdict.alias("_v"))
    return judged.select(*keep, *[F.col(f"_v.{c}").alias(c) for c in VERDICT_COLUMNS])


def match_judged(judged: DataFrame, keys: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Match uploads that were judged without rules against a table of rule keys of any size.

    The records' texts are written once and joined with ``keys (project, match_key)``; what
    comes back to an upload are only its records with a candidate. A rule meets only uploads
    that equal it in the ``scope`` columns, such as ``account_id``.
    """
    texts = judged.select("file_id", *scope, F.explode("records").alias("r")).select(
        "file_id", *scope, "r.line_no", "r.counterparty_key", "r.memo_key"
    )
    hits = ngram_hits(materialize(texts, "upload-texts"), keys, scope=scope)
    found = hits.groupBy("file_id", "line_no").agg(F.array_sort(F.collect_set("project")).alias("candidates"))
    per_upload = found.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("line_no", "candidates"))).alias("_found")
    )
    per_upload = materialize(per_upload, "upload-candidates")
    records = F.transform(
        "records",
        lambda r: r.withField(
            "candidates", F.coalesce(F.element_at(F.col("_found"), r["line_no"]), empty_candidates())
        ),
    )
    ambiguous = F.when(
        F.col("binds_all"), F.coalesce(F.exists(F.map_values("_found"), lambda c: F.size(c) >= 2), F.lit(False))
    )
    return (
        judged.join(per_upload, "file_id", "left")
        .withColumns({"records": records, "ambiguous": ambiguous})
        .withColumn("reason", F.coalesce("reason", F.when(F.col("ambiguous"), "ambiguous_match")))
        .select(*judged.columns)
    )


def typed_record(r: Column, fmt: StatementFormat = DEFAULT_FORMAT) -> dict[str, Column]:
    """The nine typed transaction columns of a bound record struct."""
    return {
        "booking_date": parse_dotted_date(r["booking_date"], fmt.date_pattern),
        "value_date": parse_dotted_date(r["value_date"], fmt.date_pattern),
        "counterparty": r["counterparty"],
        "posting_text": r["posting_text"],
        "memo": F.lower(r["memo"]),
        "balance": parse_money(r["balance"], fmt.money_type),
        "balance_currency": r["balance_currency"],
        "amount": parse_money(r["amount"], fmt.money_type),
        "amount_currency": r["amount_currency"],
    }


def keep_uploads(judged: DataFrame, keep: Column) -> DataFrame:
    """The judged uploads where ``keep`` holds.

    The condition is applied through a generator: a plain filter would be pushed below the
    verdict projection and evaluate every upload's verdict twice.
    """
    return judged.withColumn("_keep", F.explode(F.when(keep, F.array(F.lit(True))))).drop("_keep")


def explode_records(judged: DataFrame, keep: Column, extra: list[str] | None = None) -> DataFrame:
    """One row per record of the uploads where ``keep`` holds: ``file_id`` + ``extra`` + ``r``.

    The condition goes into the exploded expression rather than a filter: a filter would
    be pushed below the verdict projection and make every upload be judged twice.
    """
    cols = ["file_id", *(extra or [])]
    return judged.select(*cols, F.explode(F.when(keep, F.col("records"))).alias("r"))


# --- steps from judged uploads to record tables ---------------------------------------

NOT_TYPED = ("no_header", "missing_column", "malformed_record", "bad_money")
NOT_PARSED = ("no_header", "malformed_record")
NOT_BOUND = ("no_header", "missing_column", "malformed_record")


def _reason_not_in(reasons: Iterable[str]) -> Column:
    r = F.col("reason")
    return r.isNull() | ~r.isin(*reasons)


def lines_of(uploads: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Lines after the preamble of every upload: ``file_id, line_no, line``."""
    return with_lines(uploads, fmt).select(
        "file_id", F.explode("body").alias("x")
    ).select("file_id", "x.line_no", "x.line")


def records_of(judged: DataFrame) -> DataFrame:
    """Records of uploads with a header and no malformed record: ``file_id, line_no, fields``.

    The header's own parse does not depend on the binding, so uploads that lack a column
    still give their records here.
    """
    keep = F.col("header").isNotNull() & F.col("well_formed")
    return explode_records(judged, keep).select("file_id", "r.line_no", "r.fields")


def bound_of(judged: DataFrame) -> DataFrame:
    """Records bound to the nine transaction columns by header name (raw texts)."""
    keep = F.col("header").isNotNull() & F.col("well_formed") & F.col("binds_all")
    return explode_records(judged, keep).select(
        "file_id", "r.line_no", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS]
    )


def typed_of(judged: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Typed records of uploads that bind, parse and hold only valid money texts."""
    ex = explode_records(judged, _reason_not_in(NOT_TYPED))
    typed = typed_record(F.col("r"), fmt)
    return ex.select("file_id", F.col("r.line_no"), *[v.alias(k) for k, v in typed.items()])


def tagged_of(
    judged: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT, extra: list[str] | None = None
) -> DataFrame:
    """Typed records of accepted uploads with exactly one candidate, plus ``project``."""
    ex = explode_records(judged, F.col("reason").isNull(), extra).where(
        F.size("r.candidates") == 1
    )
    typed = typed_record(F.col("r"), fmt)
    return ex.select(
        "file_id",
        *(extra or []),
        F.col("r.line_no"),
        *[v.alias(k) for k, v in typed.items()],
        F.element_at("r.candidates", 1).alias("project"),
    )


LEDGER_COLUMNS = ["booking_date", "amount", "memo", "project"]


def rejected_of(judged: DataFrame) -> DataFrame:
    return keep_uploads(judged, F.col("reason").isNotNull()).select(
        "file_id", "account_id", "file_name", "reason"
    )
