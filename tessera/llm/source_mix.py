"""Mixing sources to target weights: how often each document is taken so that
every source's words come to its target, by pivotal dependent rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stage, unused_name
from tessera.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BLOCK = 64
SEED = 17
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    marks = F.regexp_replace(F.concat(text, F.lit(" .")), f"[{SPACE}]*[^{SPACE}]+", "x")
    return F.coalesce(F.length(marks) - 1, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, documents, source_size, target`` for ``sizes (source, size)``.

    Sources by code point, null last, take the weights in turn and share the
    size of all by weight. A target stops at ``max_repeats`` times its source's
    size and the excess is shared again, until none is above. The windows run
    over one row for each source, not over documents.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # In the order in which sources reach their most, the first that stays below it sets the level for all others.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = (order.rowsBetween(a, b) for a, b in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True).over(everything)
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return sources.select("source", "documents", "source_size", target.alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _chance(*of: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _pair(seed: int):
    """Fold step: the open document and the next one trade words until one of them is settled."""
    def step(state: Column, x: Column) -> Column:
        c = state["open"]
        deal = F.struct(
            (c["size"] * (1 - c["p"])).alias("c_up"), (c["size"] * c["p"]).alias("c_down"),
            (x["size"] * (1 - x["p"])).alias("x_up"), (x["size"] * x["p"]).alias("x_down"), _chance(c["row"], x["row"], seed=seed).alias("u"))

        def settle(d: Column) -> Column:
            up, down = F.least(d["c_up"], d["x_down"]), F.least(d["c_down"], d["x_up"])
            gains = d["u"] * (up + down) < down
            c_ends = F.when(gains, d["c_up"] <= d["x_down"]).otherwise(d["c_down"] <= d["x_up"])
            moved = F.when(gains, up).otherwise(-down)
            return F.struct(c_ends.alias("c_ends"), F.when(c_ends == gains, 1).otherwise(0).alias("extra"), moved.alias("moved"))

        def result(s: Column) -> Column:
            opened, ended = F.when(s["c_ends"], x).otherwise(c), F.when(s["c_ends"], c).otherwise(x)
            p = F.when(s["c_ends"], x["p"] - s["moved"] / x["size"]).otherwise(c["p"] + s["moved"] / c["size"])
            return F.struct(
                F.struct(opened["size"].alias("size"), opened["row"].alias("row"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p")).alias("open"),
                F.array_append(state["done"], F.struct(ended["size"].alias("size"), ended["row"].alias("row"), s["extra"].alias("extra"))).alias("done"))

        return _let(_let(deal, settle), result)

    return step


def round_copies(open_rows: DataFrame, most: int, seed: int = SEED) -> DataFrame:
    """Settle fractional copies: ``(source, row, size, extra)`` with ``extra`` 0 or 1.

    ``open_rows`` has ``source, documents, size, row, p``: ``p`` is the chance of an
    extra copy, ``documents`` an upper bound of the source's rows, and ``most`` the
    largest such bound. Two documents at a time trade words, up or down at random in
    such a way that each keeps its chance, until one is taken or left; a source's
    words thereby stay the same. Blocks of about 64 documents leave one open
    document each; those meet in the next, smaller round, so no task ever holds
    a source. The last open document of a source is drawn by its own chance,
    so a source misses its target by less than that document.
    """
    settled, left = [], most
    rows = open_rows.withColumn("left", F.col("documents"))
    for level in range(max(1, math.ceil(math.log(max(2, most), BLOCK) + 1e-9))):
        blocks = F.ceil(F.col("left") / BLOCK)
        members = F.sort_array(F.collect_list(F.struct("size", "row", "p")), asc=False)
        kind = rows.schema["row"].dataType.simpleString()
        start = F.struct(F.col("members")[0].alias("open"), F.array().cast(f"array<struct<size: bigint, row: {kind}, extra: int>>").alias("done"))
        folded = F.aggregate(F.slice("members", 2, F.size("members")), start, _pair(seed + level))
        done = stage(rows.groupBy("source", blocks.alias("left"), F.pmod(F.xxhash64(F.lit(seed + level), "size", "row"), blocks).alias("block"))
                     .agg(members.alias("members")).select("source", "left", folded.alias("f")), "mix")
        settled.append(done.select("source", F.explode("f.done").alias("d")).select("source", "d.row", "d.size", "d.extra"))
        rows = done.select("source", "left", "f.open.size", "f.open.row", "f.open.p")
        left = math.ceil(left / BLOCK)
    last = rows.select("source", "row", "size", F.when(_chance(F.col("row"), seed=seed - 1) < F.col("p"), 1).otherwise(0).alias("extra"))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often to take each row of ``sizes (doc_id, source, size)``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``: ``copies``
    is the whole part of target / source size or one more, ``taken`` is copies
    times size. Equal input gives equal output. Rows without words are never
    taken; repeated rows and null ids are rows like any other; a null source is
    a source.
    """
    sizes = stage(sizes.select("doc_id", "source", "size"), "sizes")
    targets = stage(source_targets(sizes, weights, max_repeats), "targets")
    most = targets.agg(F.max("documents")).first()[0] or 1
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)))
    is_open = (F.col("size") > 0) & (F.col("p") > 0)
    row = F.struct("doc_id", "source_size", "target", "whole")
    extra = round_copies(rated.where(is_open).select("source", "documents", "size", row.alias("row"), "p"), most, seed)
    extra = extra.select("source", "size", "row.*", "extra")
    fixed = rated.where(~is_open).select("source", "size", "doc_id", "source_size", "target", "whole", F.lit(0).alias("extra"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long")
    return (extra.unionByName(fixed).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them.

    Columns are those of ``docs``. Rows that repeat an id (or have none) are
    all taken as often as the most taken of them.
    """
    key, copies = unused_name(docs, "mix_id"), unused_name(docs, "mix_copies")
    taken = mix_sources(document_sizes(docs), weights, max_repeats, seed).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))).alias(key)).drop(key)


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
