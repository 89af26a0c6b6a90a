"""Compress vectors to short codes: k-means on each part of the vectors, where
trees over parts and over codebook entries spare comparisons."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import stage
from tessera.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors whose parts share one set of trees, and points of a leaf.
TREE_ROWS = 8_192
LEAF = 64


@lru_cache(16)
def nodes(n: int, leaf: int) -> list[tuple[int, int, int]]:
    """``start, end, first child`` of each node of a tree over ``n`` points that is halved down to leaves."""
    found, k = [(0, n, 0)], 0
    while k < len(found):
        a, b, _ = found[k]
        if b - a > leaf:
            found[k] = (a, b, len(found))
            found += [(a, (a + b) // 2, 0), ((a + b) // 2, b, 0)]
        k += 1
    return found


class Tree:
    """Points in the order of a tree's leaves, with the bounds and the sum of every node."""

    def __init__(self, order: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray):
        self.order, self.points, self.low, self.high, self.total = order, points, low, high, total

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve each node along its widest side."""
        order, spans = np.arange(len(points)), nodes(len(points), leaf)
        for a, b, child in spans:
            if child:
                inside = points[order[a:b]]
                side = np.argmax(inside.max(axis=0) - inside.min(axis=0))
                order[a:b] = order[a:b][np.argpartition(inside[:, side], (a + b) // 2 - a)]
        points = points[order]
        return cls(order, points, *(np.array([f(points[a:b], axis=0) for a, b, _ in spans]) for f in (np.min, np.max, np.sum)))


class Codebook:
    """The entries of one part, and a tree that ends in single entries."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.tree, self.norms = entries, Tree.over(entries, 1), (entries * entries).sum(axis=1)
        spans = nodes(len(entries), 1)
        self.child = np.array([c for _, _, c in spans])
        self.members = np.zeros((len(spans), len(entries)), bool)
        for k, (a, b, _) in enumerate(spans):
            self.members[k, self.tree.order[a:b]] = True

    def nearest(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point of ``tree``, ties to the lower one, and the sum of the points of each entry.

        A pair of nodes goes if another node of entries is closer to all points.
        When one entry is left for a node, the node's sum is added as it is;
        leaves with more are compared point by point in whole numbers.
        """
        spans, entry = nodes(len(tree.points), LEAF), np.empty(len(tree.points), np.int64)
        sums, loose, pairs = np.zeros_like(self.entries), np.zeros(len(entry), bool), [(0, np.array([0]))]
        while pairs:
            node, others = pairs.pop()
            a, b, child = spans[node]
            apart = np.stack([tree.low[node] - self.tree.high[others], self.tree.low[others] - tree.high[node]])
            near, far = np.maximum(apart, 0).max(axis=0), -apart.min(axis=0)
            others = others[(near * near).sum(axis=1) <= (far * far).sum(axis=1).min()]
            inner = self.child[others]
            if len(others) == 1 and not inner[0]:
                entry[a:b] = only = np.argmax(self.members[others[0]])
                sums[only] += tree.total[node]
            elif child:
                inside = inner[inner > 0]
                others = np.concatenate([others[inner == 0], inside, inside + 1])
                pairs += [(child, others), (child + 1, others)]
            else:
                choice = np.flatnonzero(self.members[others].any(axis=0))
                distance = self.norms[choice] - 2 * (tree.points[a:b] @ self.entries[choice].T)
                entry[a:b], loose[a:b] = choice[np.argmin(distance, axis=1)], True
        for k, column in enumerate(tree.points[loose].T):
            sums[:, k] += np.bincount(entry[loose], column, len(sums))
        return entry, sums


FOREST = "order binary, points binary, low binary, high binary, total binary"


def plant(vectors: np.ndarray) -> list[bytes]:
    """A tree for each part of some vectors, packed."""
    trees = [Tree.over(part, LEAF) for part in np.split(vectors.astype(np.float64), PARTS, axis=1)]
    return [np.array([getattr(t, name) for t in trees], kind).tobytes()
            for name, kind in (("order", "<i4"), ("points", "<i4"), ("low", "<i4"), ("high", "<i4"), ("total", "<f8"))]


def trees_of(row: dict, width: int) -> list[Tree]:
    order = np.frombuffer(row["order"], "<i4").reshape(PARTS, -1)
    sides = (np.frombuffer(row[name], kind).astype(np.float64).reshape(PARTS, -1, width) for name, kind in (("points", "<i4"), ("low", "<i4"), ("high", "<i4"), ("total", "<f8")))
    return [Tree(*t) for t in zip(order, *sides)]


def compress(rows: DataFrame, vector: str, id_column: str) -> tuple[DataFrame, np.ndarray | None]:
    """``rows`` plus ``code`` (a byte for each part) and ``error``, and the codebooks: part, entry, component.

    Components become whole numbers, ``floor(1024 * x)``. Each part's codebook
    starts as that part of the ``ENTRIES`` rows with the lowest ids and is
    improved ``ROUNDS`` times: every part goes to its nearest entry, and an
    entry becomes the mean of its parts, rounded down. ``error`` is the squared
    distance between a vector and its code. Rows whose vector is null or holds
    a null, infinite or undefined component are left out. Vectors that are
    empty, of another length than the first or too large for exact distances
    get no code and no error. Rows with the same id all count; those
    without an id come last. Columns of ``rows`` named like the new ones are
    replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("code", "error").where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    order = [F.asc_nulls_last(id_column), F.col("whole")]
    first = rows.select(id_column, whole.alias("whole")).where(F.size("whole") > 0).orderBy(*order).first()
    code = "code binary, error long"
    if first is None:
        return rows.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), None
    size = len(first.whole)
    width = -(-size // PARTS)
    limit = int((2.0 ** 53 / (4 * PARTS * width)) ** 0.5)  # all sums of squares then are exact in double precision
    fits = (F.size(vector) == size) & F.forall(whole, lambda x: F.abs(x) < limit)
    fields = rows.schema.fieldNames()
    usable = rows.where(fits).select(F.struct(*fields).alias("row"), whole.alias("whole"))
    start = np.array([r.whole for r in rows.where(fits).select(id_column, whole.alias("whole")).orderBy(*order).limit(ENTRIES).collect()], np.float64).reshape(-1, size)
    if not len(start):
        return rows.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}), None
    pad = [(0, 0), (0, width * PARTS - size)]
    books = np.stack(np.split(np.pad(start, pad), PARTS, axis=1))

    def grow(batches):
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                vectors = np.pad(pc.list_flatten(part.column("whole")).to_numpy().reshape(-1, size), pad)
                keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("row"))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array([p], pa.binary()) for p in plant(vectors))], names=["rows", *(f.split()[0] for f in FOREST.split(", "))])

    row_type = usable.schema["row"].dataType.simpleString()
    forest = stage(usable.mapInArrow(grow, f"rows array<{row_type}>, {FOREST}"), "vector-trees")

    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast([Codebook(b) for b in books])

        def sums(batches, shared=shared):
            total = np.zeros((PARTS, books.shape[1], width + 1))
            for batch in batches:
                for row in batch.to_pylist():
                    for k, (tree, book) in enumerate(zip(trees_of(row, width), shared.value)):
                        entry, added = book.nearest(tree)
                        total[k, :, :-1] += added
                        total[k, :, -1] += np.bincount(entry, minlength=len(added))
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell].astype(np.int64))], names=["cell", "total"])

        total = np.zeros(books.size + books.size // width, np.int64)
        for r in forest.drop("rows").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            total[r.cell] = r.total
        total = total.reshape(PARTS, -1, width + 1)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books).astype(np.float64)

    shared = spark.sparkContext.broadcast([Codebook(b) for b in books])

    def encode(batches):
        for batch in batches:
            for at in range(len(batch)):
                one = batch.slice(at, 1)
                codes, errors = [], 0
                for tree, book in zip(trees_of(one.select(one.schema.names[1:]).to_pylist()[0], width), shared.value):
                    entry, _ = book.nearest(tree)
                    back = np.argsort(tree.order)
                    codes.append(entry[back])
                    errors = errors + ((tree.points - book.entries[entry]) ** 2).sum(axis=1)[back]
                keys = pc.list_flatten(one.column("rows"))
                packed = np.stack(codes, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*keys.flatten(), pa.array([c.tobytes() for c in packed], pa.binary()), pa.array(errors.astype(np.int64))], names=[*fields, "code", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    coded = forest.mapInArrow(encode, f"{kept}, {code}")
    return coded.union(rows.where(~fits).select("*", F.lit(None).cast("binary"), F.lit(None).cast("long"))), books.astype(np.int64)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    table = read_table(spark, folder, "embeddings")
    coded, books = compress(table.select("vec_id", "label", "embedding"), "embedding", "vec_id")
    coded = stage(coded.drop("embedding"), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist() if books is not None else [])).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
