"""Mix the sources of a corpus to target weights.

Every source's documents are dealt into blocks by a hash of their content. A
source's target says how many whole passes over it the mix takes and how many
words of a last pass, whose blocks are drawn in a permuted order. Which output
shard gets how many blocks of which source is drawn from the multivariate
hypergeometric distribution down a tree that halves the shards: every shard
gets the mix it would get if all blocks were shuffled and cut into equal runs,
while only counts are shuffled. Each shard then takes its own run of every
source's permuted blocks and orders its documents at random.

Documents never meet in one place before they are written: the plan is made
from sizes per block, and each row finds its draws by its own block. Blocks are
numbered by ranges, and the lower part of the tree is split in tasks, so that a
plan takes as long as it has blocks and shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.ranks import ranked
from clickflow.sources.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Words of a block, about; a small source has LEAST_BLOCKS smaller ones.
BLOCK_WORDS = 100_000
LEAST_BLOCKS = 16
#: Words of an output shard, about.
SHARD_WORDS = 2_000_000
#: Shards that one task splits blocks among.
SUBTREE = 1024

Weights = Callable[[Sequence[str | None]], Sequence[float]]


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` words out by weight. No source gets over ``most`` times
    its size; what it would get beyond goes to the others by their weights."""
    out = [0.0] * len(sizes)
    open_ = [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def split_blocks(blocks: np.ndarray, shards: int, seed: int, first: int = 0, subtree: int = 1) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split the blocks of each source among shards: the first shard and the number of
    shards of each node with at most ``subtree`` of them, and its blocks of each
    source. A node above draws what the left half of its shards gets; all
    shards get equally many blocks, give or take one for each level. A node's
    draw depends on the seed and its place, so that a tree can be split in parts."""
    if shards <= subtree:
        yield first, shards, blocks
        return
    half = shards // 2
    part = int(blocks.sum()) * half // shards
    left = np.random.default_rng([seed, first, shards]).multivariate_hypergeometric(blocks, part, method="marginals")
    yield from split_blocks(left, half, seed, first, subtree)
    yield from split_blocks(blocks - left, shards - half, seed, first + half, subtree)


def _runs(spark: SparkSession, blocks: np.ndarray, shards: int, seed: int) -> DataFrame:
    """Each shard's run of each source's draws: ``number`` of the source, ``shard``,
    and the places from ``first`` up to ``end``."""
    starts, nodes = np.zeros_like(blocks), []
    for first, n, own in split_blocks(blocks, shards, seed, subtree=SUBTREE):
        nodes.append((first, n, starts.tolist(), own.tolist()))
        starts = starts + own

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                leaves = list(split_blocks(np.array(node["own"]), node["n"], seed, node["node"]))
                own = np.array([blocks for _, _, blocks in leaves])
                ends = np.array(node["starts"]) + own.cumsum(axis=0)
                leaf, number = np.nonzero(own)
                columns = [number.astype(np.int32), leaf + node["node"], (ends - own)[leaf, number], ends[leaf, number]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "shard", "first", "end"])

    nodes = spark.createDataFrame(nodes, "node long, n long, starts array<long>, own array<long>")
    return nodes.mapInArrow(split, "number int, shard long, first long, end long")


def _measures(id: Column, text: Column, source: Column) -> list[Column]:
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return [source.alias("source"), size.alias("size"), F.xxhash64(id, text).alias("key")]


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The columns a plan needs: ``id``, ``source``, ``size`` in words (0 for a
    null text) and ``key``, a hash of the row's id and text."""
    return docs.select(F.col(id_col).alias("id"), *_measures(F.col(id_col), F.col(text_col), F.col(source_col)))


@dataclass
class Plan:
    """``sources``: a row for each source with its ``number``, size, target and number
    of blocks. ``draws``: for each block of a source that the mix takes from, an
    array of its draws: the pass, the shard, and for the one block of a source
    that is taken in part the last key and its words."""

    sources: DataFrame
    draws: DataFrame


def plan_mix(sizes: DataFrame, weights: Weights, share: float = 1.0, most: int = 3, seed: int = 1, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> Plan:
    """Plan a mix of ``share`` times all words of ``sizes`` (see ``measured``;
    read several times). ``weights`` gets the sources by code point, null
    last, and returns their weights. No document is taken over ``most`` times.
    The driver holds one row for each source."""
    spark = sizes.sparkSession
    found = sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    names, words = [r.source for r in found], [r.n for r in found]
    targets = fill_targets(words, list(weights(names)), share * sum(words), most)
    rows = []
    for name, n, target in zip(names, words, targets):
        taken = min(round(target), most * n)
        passes, rest = divmod(taken, n) if n else (0, 0)
        rows.append((len(rows), name, n, float(target), passes, rest, max(LEAST_BLOCKS, -(-n // block_words))))
    sources = spark.createDataFrame(rows, "number int, source string, source_size long, target double, passes int, rest long, blocks long")
    of_source = lambda values: F.get(F.lit(list(values) or [0]), "number")

    dealt = _with_source(sizes, sources).withColumn("block", F.pmod("key", "blocks"))
    blocks = dealt.groupBy("number", "block").agg(F.sum("size").alias("words")).where("words > 0")
    blocks = ranked(blocks.withColumn("order", F.xxhash64(F.lit(seed), "block")), "number", "order", "block", value="words", name="block-order")
    before = F.col("before") - of_source(accumulate(words, initial=0))
    part = F.greatest(F.lit(0), F.least("words", of_source(r[5] for r in rows) - before))
    blocks = stored(blocks.select("number", "block", "words", part.alias("part")), "mix-blocks")

    cut = blocks.where("part > 0 and part < words").select("number", "block", "part")
    rows_of_cut = dealt.join(F.broadcast(cut), ["number", "block"])  # one row a source
    rows_of_cut = rows_of_cut.groupBy("number", "block", "part", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    order = Window.partitionBy("number", "block").orderBy("key")
    left = F.col("part") - (F.sum("words").over(order) - F.col("words"))
    ends = rows_of_cut.withColumn("left", left).where("left > 0 and left <= words")
    ends = ends.select("number", "block", F.struct(F.col("key").alias("last"), F.expr("left div rows").alias("words")).alias("end"))

    passes = blocks.withColumn("passes", of_source(r[4] for r in rows))
    draws = passes.select("*", F.explode(F.sequence(F.lit(0), "passes")).alias("pass")).where("pass < passes or part > 0")
    in_part = (F.col("pass") == F.col("passes")) & (F.col("part") < F.col("words"))
    draws = draws.select("number", "block", "pass", in_part.alias("in_part"), F.xxhash64(F.lit(seed), "pass", "block").alias("order"))
    draws = ranked(draws, "number", "order", "pass", "block", name="draw-order")
    found = {r.number: r.n for r in draws.groupBy("number").agg(F.count("*").alias("n")).collect()}
    counts = np.array([found.get(i, 0) for i in range(len(rows))], dtype=np.int64)
    shards = max(1, round(sum(min(round(t), most * n) for t, n in zip(targets, words)) / shard_words))

    # a draw finds its run among those that touch its stretch of places, which are few
    stretch = max(1, int(counts.sum()) // (shards * max(1, len(rows))))
    at = lambda place: F.floor(place / stretch)
    runs = _runs(spark, counts, shards, seed).withColumn("at", F.explode(F.sequence(at(F.col("first")), at(F.col("end") - 1))))
    draws = draws.withColumn("place", F.col("place") - of_source(accumulate(counts.tolist(), initial=0)))
    draws = draws.withColumn("at", at(F.col("place"))).join(runs, ["number", "at"]).where("place >= first and place < end").drop("end")
    draws = draws.join(F.broadcast(ends), ["number", "block"], "left")
    draw = F.struct("pass", "shard", F.when(F.col("in_part"), F.col("end")).alias("end"))
    draws = draws.groupBy("number", "block").agg(F.sort_array(F.collect_list(draw)).alias("draws"))
    # stored, its size is known beforehand: if small it is broadcast, and no text moves to find its draws
    return Plan(sources, stored(draws, "mix-draws"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "named")
    return rows.join(sources, rows["source"].eqNullSafe(sources["named"]), "left").drop("named")


def drawn(sizes: DataFrame, plan: Plan) -> DataFrame:
    """Add to rows with ``source``, ``size`` and ``key`` their source's
    ``source_size`` and ``target`` and the ``draws`` of the row: for each time
    that the mix takes it the pass, the shard and the words taken."""
    rows = _with_source(sizes, plan.sources).withColumn("block", F.pmod("key", "blocks"))
    rows = rows.join(plan.draws.withColumnRenamed("draws", "of_block"), ["number", "block"], "left")

    def words(draw: Column) -> Column:
        end = draw["end"]
        inside = F.when(F.col("key") < end["last"], F.col("size")).when(F.col("key") == end["last"], F.least("size", end["words"]))
        return F.when(end.isNull(), F.col("size")).otherwise(F.coalesce(inside, F.lit(0)))

    own = F.transform("of_block", lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"), words(d).alias("words")))
    own = F.filter(F.coalesce(own, F.array()), lambda d: d["words"] > 0)
    return rows.withColumn("draws", own).drop("number", "of_block", "block", "blocks", "passes", "rest")


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its n-th word and the space behind it."""
    pieces = F.split(text, SPACE, n + 1 + text.rlike("^" + SPACE).cast("int"))
    return F.substring(text, F.lit(1), F.length(text) - F.length(F.element_at(pieces, -1)))


def mix(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, with a row for each time a
    document is taken, and ``mix_shard`` and ``mix_place``. Rows of a shard lie in
    one partition in the random order of ``mix_place``. The last document taken
    from a source may be cut to its first words, so that the source meets its
    target. Null texts and texts without words are never taken. See
    ``plan_mix`` for the options."""
    plan = plan_mix(stored(measured(docs, id_col, text_col, source_col), "mix-sizes"), weights, **options)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    measures = _measures(*(F.col("row")[c] for c in (id_col, text_col, source_col)))
    rows = drawn(docs.select(row).select("row", *measures), plan)
    rows = rows.select("row", "size", "key", F.explode("draws").alias("draw"))
    place = F.xxhash64("key", "draw.pass", "draw.shard")
    text = F.col("row")[text_col]
    text = F.when(F.col("draw.words") < F.col("size"), first_words(text, F.col("draw.words").cast("int"))).otherwise(text)
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_shard", "mix_place")]
    rows = rows.select(*columns, F.col("draw.shard").alias("mix_shard"), place.alias("mix_place"))
    return rows.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_place")


def cycling(*weights: float) -> Weights:
    """Weights that repeat over the sources in order."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def source_mix(spark, tables: str) -> DataFrame:
    """How often the mix of all sources, weighted 5, 2, 1 in turn, takes each document."""
    sizes = stored(measured(spark.read.parquet(f"{tables}/documents.parquet")), "mix-sizes")
    rows = drawn(sizes, plan_mix(sizes, cycling(5, 2, 1)))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
