"""Near-duplicate vectors by a dual traversal of cover trees.

All pairs of vectors with a cosine of at least the threshold are links; linked
vectors form groups. On the unit sphere a cosine is a distance, so a ball around
a vector bounds how close its members can come to another ball's.

The top of the tree are pivots, about one for each piece of bounded size, which
themselves belong to wider ones: a vector descends to the nearest pivot below the
nearest wide one. However many vectors there are, a piece holds close ones. In each piece nested levels of balls with halving radii cover the
vectors. Two pieces are compared from their widest balls down: a pair of balls
that lie too far apart for any link is dropped with all that is in them, and a
pair so close that all of it is linked is counted as a whole. What remains is
decided by exact cosines. How much is dropped depends on the data: balls help
where vectors lie in clusters, and little where all directions are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.forest import Forest, all_pairs
from clickflow.operators.components import connected_components
from clickflow.sources.workspace import stored

#: Vectors of a piece, about; two pieces meet in one task.
PIECE = 8192
#: Radii of the levels of balls, from the finest up.
RADII = (0.125, 0.25, 0.5, 1.0)

#: More than the rounding error of single-precision products.
SLACK = 1e-5
_BLOCK = 1024
_PAIRS = 1 << 18


def unit_vectors(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A matrix with the vectors scaled to length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return (x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]).astype(kind)


def cover(x: np.ndarray, radius: float) -> np.ndarray:
    """For each row the row in whose ball of this radius it lies. Balls' centres
    are chosen in order, each outside all balls before it."""
    least = np.float32(1 - radius * radius / 2)
    centre = np.full(len(x), -1)
    centres = np.zeros(0, dtype=np.int64)
    for i in range(0, len(x), _BLOCK):
        block = x[i : i + _BLOCK]
        if len(centres):
            products = block @ x[centres].T
            best = products.argmax(axis=1)
            inside = products[np.arange(len(block)), best] >= least
            centre[i : i + len(block)][inside] = centres[best[inside]]
        free = np.flatnonzero(centre[i : i + len(block)] < 0)
        near = block[free] @ block[free].T >= least
        new = []
        open_ = np.ones(len(free), dtype=bool)
        for k in range(len(free)):
            if open_[k]:
                own = near[k] & open_
                own[k] = True
                centre[i + free[own]] = i + free[k]
                open_ &= ~own
                new.append(i + free[k])
        centres = np.append(centres, np.array(new, dtype=np.int64))
    return centre


def _levels(piece: pa.Table) -> pa.Table:
    """Add to each vector of a piece its ball's centre in each level. A level
    that has over half as many balls as the one below would not pay and is
    left out; levels nest, since each covers the centres of the finer one."""
    x = unit_vectors(piece["vector"].combine_chunks(), np.float32)
    levels = [cover(x, RADII[0])]
    for radius in RADII[1:]:
        centres = np.unique(levels[-1])
        above = centres[cover(x[centres], radius)]
        if 2 * len(np.unique(above)) <= len(centres):
            levels.append(above[np.searchsorted(centres, levels[-1])])
    flat = np.stack(levels, axis=1).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, flat.shape[1]).astype(np.int32)), pa.array(flat.ravel()))
    return piece.append_column("balls", lists).append_column("place", pa.array(np.arange(len(x), dtype=np.int32)))


class CoverTree:
    """The balls of a piece from its rows. ``levels`` run from the widest balls
    to the finest: the centres' rows, radii, and for each ball its number in
    the level above. ``members`` are rows in the order of their finest balls,
    which start at ``first`` and have ``count`` rows."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows["place"].to_numpy())
        rows = rows.take(order)
        self.x = unit_vectors(rows["vector"].combine_chunks())
        self.single = self.x.astype(np.float32)
        self.id, self.copies = rows["v"].to_numpy(), rows["copies"].to_numpy()
        balls = rows["balls"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        self.levels = []
        above = np.zeros(len(rows), dtype=np.int64)
        for level in range(balls.shape[1] - 1, -1, -1):
            centre, ball = np.unique(balls[:, level], return_inverse=True)
            apart = self.x - self.x[balls[:, level]]
            radius = np.zeros(len(centre))
            np.maximum.at(radius, ball, np.sqrt(np.einsum("ij,ij->i", apart, apart)))
            self.levels.append((centre, radius, above[centre]))
            above = ball
        self.members = np.argsort(above, kind="stable")
        self.count = np.bincount(above)
        self.first = np.cumsum(self.count) - self.count


def _near_balls(a: CoverTree, b: CoverTree, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of finest balls that may hold a link, and whether all of it is linked."""
    depth = max(len(a.levels), len(b.levels))
    level = lambda tree, k: tree.levels[max(0, k - depth + len(tree.levels))]
    may = np.ones((1, 1), dtype=bool)
    for k in range(depth):
        (ca, ra, ua), (cb, rb, ub) = level(a, k), level(b, k)
        # a tree with fewer levels stays at its widest balls meanwhile
        ua = np.arange(len(ca)) if k and depth - k >= len(a.levels) else ua
        ub = np.arange(len(cb)) if k and depth - k >= len(b.levels) else ub
        now = np.zeros((len(ca), len(cb)), dtype=bool)
        for i in range(0, len(ca), _BLOCK):
            part = slice(i, i + _BLOCK)
            if not may[np.unique(ua[part])].any():
                continue
            squares = 2 - 2 * (a.single[ca[part]] @ b.single[cb].T)
            bound = (ra[part, None] + rb + reach + SLACK).astype(np.float32)
            now[part] = (squares <= bound * bound + SLACK) & may[ua[part]][:, ub]
            if k == depth - 1:
                i_a, i_b = np.nonzero(now[part])
                apart = np.sqrt(np.maximum(squares[i_a, i_b], 0) + SLACK)
                yield i_a + i, i_b, apart + ra[i_a + i] + rb[i_b] <= reach - SLACK
        may = now


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links within one piece or between two: for each vector that has any, how
    many, and one vector of its group."""
    side = rows["side"].to_numpy()
    trees = [CoverTree(rows.filter(pa.array(side == s))) for s in np.unique(side)]
    a, b = trees[0], trees[-1]
    same = a is b
    offset = 0 if same else len(a.x)
    ids = a.id if same else np.concatenate([a.id, b.id])
    links = np.zeros(len(ids), dtype=np.int64)
    forest = Forest(len(ids))

    def link(i: np.ndarray, j: np.ndarray) -> None:
        np.add.at(links, i, b.copies[j])
        np.add.at(links, j + offset, a.copies[i])
        forest.link(i, j + offset)

    for ball_a, ball_b, whole in _near_balls(a, b, np.sqrt(2 - 2 * cosine)):
        if same:
            once = ball_a <= ball_b
            ball_a, ball_b, whole = ball_a[once], ball_b[once], whole[once]
        many = a.count[ball_a] * b.count[ball_b] > 1
        stars = [(np.zeros(0, dtype=np.int64),) * 2]
        for p, q in zip(ball_a[whole & many], ball_b[whole & many]):
            i = a.members[a.first[p] : a.first[p] + a.count[p]]
            j = b.members[b.first[q] : b.first[q] + b.count[q]]
            if same and p == q:
                links[i] += a.copies[i].sum() - a.copies[i]
            else:
                links[i] += b.copies[j].sum()
                links[j + offset] += a.copies[i].sum()
                stars.append((np.repeat(i[:1], len(j)), j + offset))
            stars.append((np.repeat(i[:1], len(i)), i))
        forest.link(*map(np.concatenate, zip(*stars)))
        ball_a, ball_b = ball_a[~(whole & many)], ball_b[~(whole & many)]
        sizes = np.cumsum(a.count[ball_a] * b.count[ball_b])
        cuts = np.searchsorted(sizes, np.arange(_PAIRS, sizes[-1] if len(sizes) else 0, _PAIRS))
        for p, q in zip(np.split(ball_a, cuts), np.split(ball_b, cuts)):
            k, i, j = all_pairs(a.count[p], b.count[q])
            i, j = a.members[a.first[p[k]] + i], b.members[b.first[q[k]] + j]
            if same:
                once = (p[k] < q[k]) | (i < j)
                i, j = i[once], j[once]
            for part in range(0, len(i), _PAIRS):
                i_, j_ = i[part : part + _PAIRS], j[part : part + _PAIRS]
                close = np.einsum("ij,ij->i", a.x[i_], b.x[j_]) >= cosine
                link(i_[close], j_[close])
    some = np.flatnonzero(links)
    return pa.table({"v": ids[some], "links": links[some], "other": ids[forest.root[some]]})


def similar_vectors(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", piece: int = PIECE) -> DataFrame:
    """Groups of near-duplicate vectors: for each row of ``rows`` its ``vec_id``,
    ``n_links``, the number of other rows whose cosine with it is ``cosine`` or
    more, and ``component_id``, the smallest id that links lead to.

    Vectors that are null, empty, zero or have a null or non-finite component
    link with nothing, and vectors link only with those of the same length.
    Equal vectors are compared once and counted as often as they occur. Rows
    without an id are linked but cannot name a group.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    key = F.when(valid, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))).alias("key")
    rows = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).select("vec_id", "vector", key)
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    distinct = stored(distinct.select(F.monotonically_increasing_id().alias("v"), "*"), "distinct-vectors")

    found = _links(distinct.select("v", "vector", "copies"), cosine, piece)
    found = stored(found, "vector-links")
    groups = connected_components(found.select("v", "other")).withColumnRenamed("id", "v")
    names = distinct.select("v", "first").join(groups, "v").groupBy("component").agg(F.min("first").alias("least"))
    groups = groups.join(names, "component").select("v", "least")
    counts = found.groupBy("v").agg(F.sum("links").alias("links"))
    facts = distinct.select("v", "key", "copies", "first").join(counts, "v", "left").join(groups, "v", "left")
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    facts = stored(facts.select("key", links, F.coalesce("least", "first").alias("component_id")), "vector-groups")
    out = rows.drop("vector").join(facts, "key", "left")
    own = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"))


def _links(distinct: DataFrame, cosine: float, piece: int) -> DataFrame:
    spark = distinct.sparkSession
    distinct = distinct.withColumn("size", F.size("vector"))
    sizes = {r.size: r.n for r in distinct.groupBy("size").agg(F.count("*").alias("n")).collect()}
    parts = [_links_of_size(distinct.where(F.col("size") == s).drop("size"), n, cosine, piece) for s, n in sizes.items()]
    out = spark.createDataFrame([], "v long, links long, other long")
    for part in parts:
        out = out.union(part)
    return out


class Pivots:
    """Unit vectors that others gather around. The first few are wide ones, each
    of which has the pivots nearest to it, and itself."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.wide = centres[: max(1, int(len(centres) ** 0.5))]
        owner = (centres @ self.wide.T).argmax(axis=1)
        owner[: len(self.wide)] = np.arange(len(self.wide))
        self.below = np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the pivot it belongs to, and the distance."""
        wide = (x @ self.wide.T).argmax(axis=1)
        pivot, product = np.zeros(len(x), dtype=np.int32), np.zeros(len(x))
        for w in np.unique(wide):
            own = np.flatnonzero(wide == w)
            products = x[own] @ self.centres[self.below[w]].T
            best = products.argmax(axis=1)
            pivot[own], product[own] = self.below[w][best], products[np.arange(len(own)), best]
        return pivot, np.sqrt(np.maximum(2 - 2 * product, 0))


def _near_pieces(cells: pd.DataFrame, pivots, reach: float, spark: SparkSession) -> DataFrame:
    """Every ``piece`` with each ``partner`` that may hold a link, itself too. Cells
    are the pivots with vectors, their radius and their pieces."""
    shared = spark.sparkContext.broadcast(cells)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, radius, first, pieces = (shared.value[c].to_numpy() for c in ("pivot", "radius", "first_piece", "pieces"))
        centres = pivots.value.centres[pivot]
        for batch in batches:
            for i in batch.column(0).to_numpy():
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres[i], 0))
                near = np.flatnonzero(apart <= radius + radius[i] + reach + SLACK)
                _, a, b = all_pairs(np.full(len(near), pieces[i]), pieces[near])
                b += np.repeat(first[near], pieces[i] * pieces[near])
                yield pa.RecordBatch.from_arrays([pa.array(a + first[i]), pa.array(b)], ["piece", "partner"])

    return spark.range(len(cells)).mapInArrow(pairs, "piece long, partner long")


def _links_of_size(vectors: DataFrame, n: int, cosine: float, piece: int) -> DataFrame:
    """Links between ``n`` vectors of one length. The driver holds one vector for
    each piece."""
    spark = vectors.sparkSession
    pivots = vectors.orderBy(F.xxhash64("v")).select("vector").limit(-(-n // piece)).toArrow()
    pivots = spark.sparkContext.broadcast(Pivots(unit_vectors(pivots["vector"].combine_chunks())))

    @F.arrow_udf("struct<pivot: int, away: double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = pivots.value.nearest(unit_vectors(batch)) if len(batch) else (np.zeros(0, np.int32), np.zeros(0))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found], ["pivot", "away"])

    near = nearest.asNondeterministic()(F.col("vector"))
    vectors = stored(vectors.withColumn("near", near).select("v", "vector", "copies", "near.*"), "vectors-by-pivot")
    cells = vectors.groupBy("pivot").agg(F.max("away").alias("radius"), F.count("*").alias("n")).toArrow().to_pandas()
    cells["pieces"] = -(-cells["n"] // piece)
    cells["first_piece"] = cells["pieces"].cumsum() - cells["pieces"]
    partners = stored(_near_pieces(cells, pivots, np.sqrt(2 - 2 * cosine), spark), "near-pieces")

    own = F.col("first_piece") + F.pmod(F.xxhash64("v"), F.col("pieces"))
    covered = vectors.join(spark.createDataFrame(cells[["pivot", "first_piece", "pieces"]]), "pivot").select("v", "vector", "copies", own.alias("piece"))
    balls, place = T.StructField("balls", T.ArrayType(T.IntegerType())), T.StructField("place", T.IntegerType())
    schema = T.StructType([*covered.schema, balls, place])
    covered = stored(covered.groupBy("piece").applyInArrow(_levels, schema), "cover-trees")
    pairs = covered.join(partners, "piece").select(
        "v", "vector", "copies", "balls", "place",
        F.least("piece", "partner").alias("a"), F.greatest("piece", "partner").alias("b"),
        (F.col("piece") > F.col("partner")).cast("int").alias("side"),
    )
    return pairs.groupBy("a", "b").applyInArrow(lambda rows: _compare(rows, cosine), "v long, links long, other long")


def vector_groups(spark, tables: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.95."""
    groups = similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
