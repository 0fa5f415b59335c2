"""URL filters: ordered host and path rules, and a Bloom filter cascade for listed hosts.

The cascade's first level holds the listed hosts. The hosts of the corpus that it wrongly
reports form the second level, the listed hosts that this one reports the third, and so on
until nothing is reported wrongly. For every host of the corpus the first level that does not
report it tells whether it is listed, without error and without a join. All steps are
built-in functions; a filter is an array of longs that a scalar subquery puts into the plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm.tables import table
from kassenbuch.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHES = 3
BITS_PER_KEY = 8
# Keys up to which a level is sent to all tasks (8 MB of filter); longer lists are joined.
MAX_LEVEL_KEYS = 8_000_000

# Verdict, host and path: the host and all its subdomains, where the path starts like this.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Parts of host names that put a host on the list.
LISTED_NAMES = r"(^|[.-])(spam|pills|casino|warez|porn|malware|phishing)([.-]|$)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with small letters, and path; both empty for null and where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Longest rule that fits, written as host and path, and its verdict; null where none does."""
    rule = verdict = None
    for kind, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        text = F.lit(name + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    if rule is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return rule, verdict


@dataclass
class Level:
    """One Bloom filter: an array of longs with ``size`` bits in all."""

    bits: Column
    size: int
    number: int

    def reports(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        found = F.lit(True)
        for place in _places(key, self.size, self.number):
            word = F.get(self.bits, F.shiftright(place, 6).cast("int"))
            found = found & (F.expr("1L").bitwiseAND(_shifted(word, place)) == 1)
        return found


def _shifted(word: Column, place: Column) -> Column:
    return F.call_function("shiftrightunsigned", word, F.pmod(place, F.lit(64)).cast("int"))


def _places(key: Column, size: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(HASHES)]


def _level(keys: DataFrame, count: int, number: int) -> Level:
    """Filter over ``keys (key)``, as a one-row subquery of all its longs in order."""
    size = 64 * max(1, -(-count * BITS_PER_KEY // 64))
    spots = keys.select(F.explode(F.array(*_places(F.col("key"), size, number))).alias("place"))
    words = spots.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.expr("1L"), F.pmod("place", F.lit(64)).cast("int"))).alias("bits")
    )
    every = keys.sparkSession.range(size // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    ordered = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    one = materialize(every.agg(ordered["bits"].alias("bits")), "bloom-level")
    return Level(one.scalar(), size, number)


def listed_in_cascade(
    universe: DataFrame, max_level_keys: int = MAX_LEVEL_KEYS
) -> tuple[Callable[[Column], Column] | None, DataFrame]:
    """Exact membership of ``universe (key, listed)`` as a function of a column of keys.

    Returns that function, or None if a level would hold over ``max_level_keys`` keys; then
    the listed keys, which are returned too, have to be joined. Keys outside the universe may
    be reported wrongly.
    """
    universe = materialize(universe.groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    wanted, levels = True, []
    left = universe
    while True:
        count = left.where(F.col("listed") == wanted).count()
        if count > max_level_keys:
            return None, universe.where("listed").select("key")
        if not count:
            break
        level = _level(left.where(F.col("listed") == wanted), count, len(levels))
        levels.append(level)
        # Of the other side only what this level reports wrongly is still open.
        reported = level.reports(F.col("key"))
        left = materialize(left.where((F.col("listed") == wanted) | reported), "url-keys-left")
        wanted = not wanted

    def member(key: Column) -> Column:
        found = F.lit(len(levels) % 2 == 1)
        for level in reversed(levels):
            found = F.when(level.reports(key), found).otherwise(F.lit(level.number % 2 == 1))
        return found

    return member, universe.where("listed").select("key")


def listed_hosts(entries: DataFrame) -> DataFrame:
    """Distinct hosts of a list with the column ``url``, whose entries are urls or bare hosts."""
    url = F.col("url")
    full = F.when(url.contains("://"), url).otherwise(F.concat(F.lit("//://"), url))
    return entries.select(host_and_path(full)[0].alias("key")).where("key != ''").distinct()


def judge_urls(
    pages: DataFrame, listed: DataFrame | None = None, listed_names: str = LISTED_NAMES, rules=RULES
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; without one, listed hosts are blocked and all others
    allowed. ``listed`` holds urls or hosts in its column ``url``; a null or repeated entry
    changes nothing. Without such a table, hosts whose names match ``listed_names`` are the
    list. Null urls and urls without ``://`` have an empty host and are allowed. Columns that
    already have one of the four names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    hosts = pages.select(F.col("host").alias("key"))
    if listed is None:
        hosts = hosts.withColumn("listed", F.col("key").rlike(listed_names))
    else:
        marked = listed_hosts(listed).withColumn("_on_list", F.lit(True))
        hosts = hosts.distinct().join(marked, "key", "left").select("key", F.col("_on_list").isNotNull().alias("listed"))
    member, blocked = listed_in_cascade(hosts)
    if member is None:
        blocked = blocked.select(F.col("key").alias("host"), F.lit("block").alias("_own"))
        judged = pages.join(blocked, "host", "left").withColumns(
            {"rule": rule, "verdict": F.coalesce(verdict, "_own", F.lit("allow"))}
        )
        return judged.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("rule", "verdict")], "rule", "verdict")
    own = F.when(member(F.col("host")), "block").otherwise("allow")
    return pages.withColumns({"rule": rule, "verdict": F.coalesce(verdict, own)})


def judged_urls(spark, sf_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
