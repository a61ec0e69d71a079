"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups. Equal fingerprints are looked at once. The search for
close ones is exact: if two fingerprints differ in at most d bits and are cut
into n bands, they agree on n - d whole bands, so only fingerprints with so many
equal bands meet. The more fingerprints there are, the more bands they are cut
into, so that those that meet stay few. They are held in a hierarchical index: sorted by Gray rank,
which puts fingerprints with few differing bits side by side, with the bits
that neighbours share factored into the nodes above them. Two nodes whose
shared bits already differ too much are dropped with all that is below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.forest import Forest, all_pairs
from clickflow.operators.components import connected_components
from clickflow.sources.workspace import stored

#: Children of an index node.
FAN_OUT = 8
#: Node pairs that a task compares at once.
FRONTIER = 1 << 18
#: Fingerprints with common bands that one index holds; more are cut into
#: pieces, and every two pieces meet in an index of their own.
PIECE = 2048
#: Rows of a search task, about.
TASK_ROWS = 20_000

_SHINGLES = 1 << 16


def fingerprint_of(text: str, words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of the
    shingles' XXH64 hashes (seed 42) have it set. A text with fewer words is
    one shingle; a text without words has fingerprint 0."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = list(zip(*(found[k:] for k in range(words)))) or [tuple(found)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(shingles), _SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles[i : i + _SHINGLES]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = (fingerprint_of(t.as_py() or "", words) for t in texts)
            yield pa.array(np.fromiter(out, dtype=np.uint64, count=len(texts)).view(np.int64))

    return fingerprints(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the Gray code's order."""
    out = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Levels of nodes over fingerprints in sorted order. A node covers some
    neighbours of one set: ``mask`` has the bits that all of them share,
    ``bits`` the values of these, ``first`` and ``count`` its children."""

    def __init__(self, bits: np.ndarray, sets: np.ndarray):
        n = len(bits)
        full = np.full(n, ~np.uint64(0))
        self.levels = [(bits, full, np.arange(n), np.zeros(n, dtype=np.int64))]
        while len(sets) > 1 and (sets[1:] == sets[:-1]).any():
            starts = np.flatnonzero(np.concatenate(([True], sets[1:] != sets[:-1])))
            sizes = np.diff(np.append(starts, len(sets)))
            within = np.arange(len(sets)) - np.repeat(starts, sizes)
            first = np.flatnonzero(within % FAN_OUT == 0)
            count = np.diff(np.append(first, len(sets)))
            bits, mask = self.levels[-1][:2]
            differ = bits ^ np.repeat(bits[first], count)
            shared = np.bitwise_and.reduceat(mask & ~differ, first)
            self.levels.append((bits[first] & shared, shared, first, count))
            sets = sets[first]
        self.sets = sets

    def close_pairs(self, a: np.ndarray, b: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints at most ``most`` bits apart below the given
        pairs of top nodes, part by part."""
        todo = [(len(self.levels) - 1, a, b)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > FRONTIER:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            bits, mask, first, count = self.levels[level]
            near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= most
            a, b = a[near], b[near]
            if level == 0:
                yield a, b
            elif len(a):
                i, j, k = all_pairs(count[a], count[b])
                below_a, below_b = first[a[i]] + j, first[b[i]] + k
                once = (a[i] != b[i]) | (below_a <= below_b)
                todo.append((level - 1, below_a[once], below_b[once]))


def _search(rows: pa.Table, most: int) -> pa.Table:
    """Link the close fingerprints of a task's cells. A cell is the value of some
    bands and two pieces; within one piece all pairs count, else those across."""
    cell, side, bits = (rows[c].to_numpy() for c in ("cell", "side", "bits"))
    bits = bits.view(np.uint64)
    order = np.lexsort((gray_rank(bits), side, cell))
    cell, side, bits = cell[order], side[order], bits[order]
    _, sets = np.unique(np.stack([cell, side]), axis=1, return_inverse=True)
    index = GrayIndex(bits, sets.ravel())
    at = np.searchsorted(sets.ravel(), index.sets)
    cell, side = cell[at], side[at]
    alone = np.flatnonzero(side == 0)
    first = np.flatnonzero((side[:-1] == 1) & (side[1:] == 2) & (cell[:-1] == cell[1:]))
    forest = Forest(len(bits))
    for a, b in index.close_pairs(np.append(alone, first), np.append(alone, first + 1), most):
        forest.link(a, b)
    a, b = forest.links()
    return pa.table({"a": bits[a].view(np.int64), "b": bits[b].view(np.int64)})


def common_bands(most: int, n: int, piece: int = PIECE) -> list[int]:
    """Masks over bands of the 64 bits, one of which covers only equal bits of any
    two fingerprints at most ``most`` bits apart. Bands are as few as leave, of
    ``n`` fingerprints spread evenly, at most half a ``piece`` with an equal value."""
    bands = most + 1
    while n > piece // 2 << 64 * (bands - most) // bands and bands < 2 * most + 2:
        bands += 1
    ends = [64 * k // bands for k in range(bands + 1)]
    each = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:])]
    return [sum(own) for own in combinations(each, bands - most)]


def close_fingerprints(prints: DataFrame, most: int, piece: int = PIECE, spread: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (the one column of
    ``prints``, distinct) at most ``most`` bits apart into groups. ``spread``
    is their number, if known."""
    spread = prints.count() if spread is None else spread
    masks = common_bands(most, spread, piece)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    value = [F.struct(F.lit(k).alias("bands"), F.col("bits").bitwiseAND(signed(mask)).alias("value")) for k, mask in enumerate(masks)]
    rows = prints.toDF("bits").withColumn("key", F.explode(F.array(*value)))
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"))
    crowded = sizes.where(F.col("n") > piece).select("key", F.ceil(F.col("n") / piece).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("bits"), "pieces").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("pieces"), F.lit(1)) - 1))
    rows = rows.join(crowded, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
    rows = rows.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        "bits",
    )
    tasks = max(spread * len(masks) // TASK_ROWS, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("task", F.pmod("cell", F.lit(tasks)))
    return rows.groupBy("task").applyInArrow(lambda cells: _search(cells, most), "a long, b long")


def _groups(prints: DataFrame, most: int) -> DataFrame:
    """Every distinct fingerprint of ``prints`` (columns ``doc_id`` and
    ``fingerprint``) with the smallest id that has it, and its group's
    smallest id and the fingerprint that has this one."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), most))
    linked = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint")
    # a group's first member: ids before nulls, then by id
    member = F.struct(F.col("first").isNull().alias("no_id"), "first", "fingerprint")
    least = linked.groupBy("component").agg(F.min(member).alias("least"))
    linked = linked.join(least, "component").select("fingerprint", "least")
    names = distinct.join(linked, "fingerprint", "left").withColumn("least", F.coalesce("least", member))
    names = names.select("fingerprint", F.col("least.first").alias("component_id"), F.col("least.fingerprint").alias("leader"))
    return stored(names, "fingerprint-groups")


def near_duplicates(docs: DataFrame, words: int = 3, most: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: a row ``doc_id``, ``fingerprint``,
    ``component_id`` for every row of ``docs``, whatever other columns it has.

    ``words`` is the length of a shingle and ``most`` the number of bits in
    which linked fingerprints may differ. ``component_id`` is the smallest id
    of the group. Null texts count as empty, and texts without words are
    linked with each other. Rows without an id are grouped but cannot name a
    group; a group of such rows alone has a null ``component_id``.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    return prints.join(_groups(prints, most).drop("leader"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 3, most: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that remain when one of each group of near-duplicates
    stays: the one with the smallest id, and a single one of rows that
    repeat this id, chosen by its content. A group of rows without ids keeps one of them."""
    mark = "simhash of " + " ".join(docs.columns)  # no column has this name
    docs = stored(docs.withColumn(mark, fingerprint(F.col(text_col), words)), "fingerprinted")
    groups = _groups(docs.select(F.col(id_col).alias("doc_id"), F.col(f"`{mark}`").alias("fingerprint")), most)
    leaders = groups.where("fingerprint = leader")
    leads = (docs[f"`{mark}`"] == leaders["fingerprint"]) & docs[id_col].eqNullSafe(leaders["component_id"])
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != mark))
    kept = docs.join(leaders, leads, "left_semi").groupBy(mark).agg(F.min_by(whole, F.xxhash64(F.col(text_col))).alias("row"))
    return kept.select("row.*")


def hexadecimal(fingerprints: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))


def simhash_groups(spark, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, at
    most three differing bits."""
    docs = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return docs.withColumn("fingerprint", hexadecimal(F.col("fingerprint")))
