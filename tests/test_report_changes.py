"""Changes of the project report by upload, on invented statements."""

import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from kassenbuch.operators.contributions import add_contributions, report_changes_of
from kassenbuch.operators.matching import AliasRules
from kassenbuch.operators.report import returns_report
from kassenbuch.operators.uploads import judge_uploads, tagged_of
from kassenbuch.operators.upsert import apply_uploads
from tests.test_statements import BAD, SHOP, SOLAR, WIND, file
from tests.test_uploads import RULES, uploads


def test_changes_add_up_to_the_current_report(spark, workdir):
    rng = random.Random(2)
    versions = [file(*rng.choices([SOLAR, WIND, SHOP], k=3)) for _ in range(12)] + [file(SOLAR, BAD), file(SHOP)]
    files = uploads(spark, versions).withColumn("file_name", F.concat(F.lit("s"), F.col("file_id") % 3))
    rules = AliasRules.load(spark.createDataFrame(RULES, "project string, alias string"))
    table = f"{workdir}/kept"
    # Uploads arrive out of order, and some of them twice.
    for part in (files.where("file_id % 4 != 1"), files.where("file_id < 8"), files, files):
        add_contributions(table, part, rules)
    got = sorted(report_changes_of(spark, table).collect(), key=lambda r: (r["uploaded_at"], r["file_id"]))

    per_file = {}
    for r in tagged_of(judge_uploads(files, rules)).collect():
        sums = per_file.setdefault(r["file_id"], {}).setdefault(r["project"], [D(0), D(0)])
        sums[r["amount"] >= 0] += r["amount"]
    order = [(r["file_id"], r["file_name"]) for r in files.orderBy("uploaded_at", "file_id").collect() if r["file_id"] != 13]
    last, totals, want = {}, {}, []
    for upload, name in order:
        old = last.get(name)
        new, before = per_file.get(upload, {}), per_file.get(old, {})
        for project in sorted({*new, *before}):
            change = [a - b for a, b in zip(new.get(project, [D(0)] * 2), before.get(project, [D(0)] * 2))]
            totals[project] = [a + b for a, b in zip(totals.get(project, [D(0)] * 2), change)]
            want.append((upload, project, old, *change, *totals[project]))
        last[name] = upload
    columns = ("file_id", "project", "replaced_file_id", "investment_change", "repayment_change", "investment", "repayment")
    assert sorted(tuple(r[c] for c in columns) for r in got) == sorted(want)

    current = returns_report(apply_uploads(f"{workdir}/ledger", judge_uploads(files, rules)), ["project"]).collect()
    assert {r["project"]: [r["investment"], r["repayment"]] for r in current} == {p: t for p, t in totals.items() if any(t)}
