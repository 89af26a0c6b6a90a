"""Secret scans: find credentials in texts and tell, from how many owners share a
value across the corpus, copied examples from live-looking secrets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stage, unused_name
from tessera.sources.tables import read_table

#: Kind: pattern, group that holds the value, least length of the value.
BASE_KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Reported only if ownership makes them look live: long runs of characters that look random, and private keys.
ADDED_KINDS = {
    "token": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]*+(?:-[^-]++){0,20}+-----END [A-Z ]{0,40}PRIVATE KEY-----", 0, 0),
}
KINDS = BASE_KINDS | ADDED_KINDS
#: What stands before a hex string that is a credential. Others are checksums, commits and ids.
CREDENTIAL = r"(?i)(?:password|passwd|secret|token|key|bearer|credentials?)[^A-Za-z0-9]{1,5}(?:[A-Za-z]{1,6}[^A-Za-z0-9]{1,3})?\z"
#: Parts of slugs, file names and ids: up to four characters, hex digits too few for the kind "hex", words and numbers (also joined, as in HolidayPhotos2024).
READABLE = (r"(?<![A-Za-z0-9])(?:[A-Za-z0-9]{1,4}|[0-9a-f]{1,31}|[0-9A-F]{1,31}|(?:[A-Z][a-z]+|[a-z]{3,}|[A-Z]{3,}|[0-9]{4,}[A-Za-z]?|[0-9]+)++)(?![A-Za-z0-9])"
            r"|[-_]")
#: Characters outside readable parts that make a token look random.
LEAST_RANDOM = 13
#: A word for credentials right before a long value with a digit that is no date, time or Unix time.
LABELLED = r"(?i)(?:password|passwd|secret|token|key)[-_](?!(?:1\d|20)\d{8})(?=[a-z]{0,40}[0-9])[a-z0-9]{10}"
LIVE_OWNERS, LIVE_REPOSITORIES = 2, 20
MASK = "[secret]"


def looks_random(token: Column) -> Column:
    """Whether a token has letters and digits and is more than a slug, a file name or an id."""
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]") & ((F.length(F.regexp_replace(token, READABLE, "")) >= LEAST_RANDOM) | token.rlike(LABELLED))


def matches(text: Column, kind: str) -> Column:
    """Matches of one kind as ``start, kind_no, end, value, credential`` in code points, end exclusive.

    The text between matches and the matches themselves, laid end to end, give
    the positions. Texts without a match skip the work.
    """
    pattern, group, least = KINDS[kind]
    credential = (lambda gap: gap.rlike(CREDENTIAL)) if kind == "hex" else lambda gap: F.lit(True)
    none = F.array().cast("array<struct<start: int, kind_no: int, end: int, value: bigint, credential: boolean>>")
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).alias("size"), credential(gap).alias("credential"))).alias("gap"))

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]["size"]
        end = start + F.length(m["all"])
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("kind_no"), end.alias("end"), F.xxhash64(m["value"]).alias("value"), m["gap"]["credential"].alias("credential"))
        counts = F.length(m["value"]) >= least
        if kind == "token":
            counts &= looks_random(m["value"])
        return F.struct(end.alias("at"), F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.filter(found, lambda m: m["all"].isNotNull())
    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), place)["spans"]
    return F.when(text.rlike(pattern), placed).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate secrets of a text, by start and kind. A token that overlaps another kind is left out."""
    base = F.concat(*(matches(text, kind) for kind in KINDS if kind != "token"))
    tokens = F.filter(matches(text, "token"), lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return F.array_sort(F.concat(base, tokens))


def ownership(found: DataFrame) -> DataFrame:
    """``value, owners, repositories``: how many distinct ones share each candidate value.

    ``found`` has ``value, owner, repository``. Repeats are combined before each
    shuffle, so a value that a third of all documents copy stays small.
    """
    by_owner = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``.

    A span has ``kind, start, end, value`` (a hash), ``owners, repositories`` that
    share the value, and ``live``: at most ``LIVE_OWNERS`` owners and
    ``LIVE_REPOSITORIES`` repositories have it, and a hex string has a word for
    credentials before it. Assigned values, access keys and hex strings are always
    listed, private keys and random-looking tokens only if live. Null texts have no spans; repeated rows are judged one by one; rows
    with a null owner count as one more owner.
    """
    rows = stage(docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).cast("string").alias("repository"), candidates(F.col(text)).alias("found"))
                 .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.where(F.size("found") > 0).select("row", "doc_id", "owner", "repository", F.explode("found").alias("f")).select("row", "doc_id", "owner", "repository", "f.*")
    judged = each.join(ownership(each), "value").withColumn(
        "live", F.col("credential") & (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES))
    kind = F.array(*map(F.lit, KINDS))[F.col("kind_no")]
    span = F.struct("start", "kind_no", "end", kind.alias("kind"), "value", "owners", "repositories", "live")
    listed = judged.where(F.col("live") | (F.col("kind_no") < len(BASE_KINDS)))
    spans = listed.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return (rows.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def mask_live_secrets(docs: DataFrame, owner: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with live-looking secrets replaced by a mask; columns and rows unchanged.

    Values that many owners or repositories share are examples and stay, as do
    checksums and other hex strings that no word marks as credentials.
    """
    key, live = unused_name(docs, "secret_id"), unused_name(docs, "secret_values")
    found = scan_secrets(docs, owner, text=text).select(F.col("doc_id").alias(key), F.explode(F.filter("spans", lambda s: s["live"])["value"]).alias(live))
    found = found.groupBy(key).agg(F.collect_set(live).alias(live))
    spans = F.filter(candidates(F.col(text)), lambda s: s["credential"] & F.array_contains(F.col(live), s["value"]))

    def cut(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(F.col(text)))))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(key)), "left")
    return joined.select(*(F.when(F.col(live).isNull(), F.col(c)).otherwise(masked).alias(c) if c == text else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they stand."""
    scanned = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind_no"] < len(BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                          F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
