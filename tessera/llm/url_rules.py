"""URL filtering by host and path rules, looked up in Bloom filter cascades that
answer exactly for every key of the corpus."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import stage, unused_name
from tessera.sources.tables import read_table

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BITS_PER_KEY = 10
HASHES = 7
MAX_KEYS = 20_000_000


class Level:
    """One Bloom filter, as 64-bit words that Spark folds into a constant."""

    def __init__(self, keys: DataFrame, count: int, salt: int):
        self.bits, self.salt = 64 * (count * BITS_PER_KEY // 64 + 1), salt
        words = (keys.select(F.explode(F.array(*self.positions(F.col("key")))).alias("bit"))
                 .groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("bits")))
        self.words = [0] * (self.bits // 64)
        for row in words.toLocalIterator():
            self.words[row.word] = row.bits

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt * HASHES + k)), F.lit(self.bits)) for k in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in self.positions(key)]
        return reduce(Column.__and__, tests)


class Cascade:
    """Exact membership in ``listed`` for all keys of ``universe`` (both ``key string``).

    The first filter holds the listed keys. Each next one holds the keys that
    the one before takes for its own by mistake, from the other side in turn,
    until there are none. A look-up needs no join, only the filters: 10 bits
    for each listed key and ever fewer for the rest. The filters travel with
    the plan, so a list should have at most about ``MAX_KEYS`` keys.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Level] = []
        inside, outside = listed.where("key is not null").distinct(), universe.where("key is not null").distinct()
        while count := inside.count():
            level = Level(inside, count, len(self.levels))
            mistaken = outside.where(level.may_hold(F.col("key")))
            if not self.levels:
                mistaken = mistaken.join(inside, "key", "left_anti")
            self.levels.append(level)
            inside, outside = stage(mistaken, "mistaken"), inside

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.may_hold(key) & ~found
        return F.coalesce(found, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits its
    host and all subdomains if the path starts with the rule's; the longest that
    fits decides, and a URL that no rule lists is allowed. A URL's possible rules
    are its last host labels with its first path characters, in the sizes that
    the rules have; the distinct ones of all pages are the universe for which the
    cascades are exact. A longer list than ``MAX_KEYS`` is dealt by hash into
    several, each looked up in a pass of its own. Null and malformed URLs have an empty host and path.
    Existing columns with the names of the new ones are replaced.
    """
    keys = stage(rules.select(F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")), "rules")
    sizes = keys.agg(F.collect_set("labels"), F.collect_set("chars")).first()
    host, path = host_and_path(F.col(url))
    judged = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    possible = F.array(*(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels in sorted(sizes[0]) for chars in sorted(sizes[1]))).cast("array<string>")
    universe = stage(judged.select(F.explode(possible).alias("key")).distinct(), "url_keys")
    parts = keys.count() // MAX_KEYS + 1
    judged = judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    for part in range(parts):
        here = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        mine = keys.where(here)
        listed = Cascade(mine.select("key"), universe.where(here))
        blocked = Cascade(mine.where("verdict = 'block'").select("key"), mine.select("key"))
        fitting = F.filter(possible, lambda key: (F.pmod(F.xxhash64(key), F.lit(parts)) == part) & listed.contains(key))
        longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("chars"), key.alias("key"))))["key"]
        found = unused_name(judged, "found")
        better = F.length(found) > F.coalesce(F.length("rule"), F.lit(-1))
        judged = judged.withColumn(found, longest).withColumns({
            "rule": F.when(better, F.col(found)).otherwise(F.col("rule")),
            "verdict": F.when(better, F.when(blocked.contains(F.col(found)), "block").otherwise("allow")).otherwise(F.col("verdict"))}).drop(found)
        judged = stage(judged, "judged") if part < parts - 1 else judged
    return judged


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each web page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
