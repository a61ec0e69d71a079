"""Find passages of test sets in training documents, tolerating substitutions.

A spaced seed hashes some words of a short span and ignores the others, so it
still matches where an ignored word was replaced. MASKS leave no gap: however
two of WINDOW consecutive words are replaced, some seed within them survives.
Seeds of training documents that a filter cannot rule out are joined with the
seeds of the test items. Each hit gives an alignment, along which the words
around it are compared. An item that is shorter than such a window is sought as
a whole, by a seed of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bits import BitFilter
from clickflow.llm.words import ALPHANUMERIC, find_words, hash_words, lists_by_text, rolling_in_texts, slices
from clickflow.sources.workspace import stored

#: Word positions that each seed looks at.
MASKS = ((0, 1, 3, 5, 6, 7), (0, 1, 2, 3, 6, 7))
#: An overlap has so many consecutive words, of which so many may differ.
WINDOW, SUBSTITUTIONS = 13, 2
#: An item of fewer words is anywhere by chance, so it counts only as a whole document.
PHRASE = 5

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SEEDS = "struct<words: array<int>, seeds: array<struct<at: int, seed: bigint>>>"


def _seeds_of(texts: pa.Array, masks: Sequence[tuple[int, ...]], keep: BitFilter | None) -> pa.Array:
    """The word hashes and seeds of each text; only seeds that ``keep`` may hold,
    and no words of a text without any."""
    parts = []
    for part in slices(texts):
        words = find_words(part, ALPHANUMERIC)
        hashes = hash_words(part, words)
        at, seeds = [], []
        for mask in masks:
            found, place = rolling_in_texts(hashes, words, mask)
            if keep:
                kept = keep.find(found)
                found, place = found[kept], place[kept]
            seeds.append(found)
            at.append(place)
        seeds, at = np.concatenate(seeds), np.concatenate(at)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        order = np.argsort(text, kind="stable")
        text, at, seeds = text[order], at[order], seeds[order]
        n = len(part.offsets) - 1
        of_word = words.text_of_word()
        with_seed = np.isin(of_word, text)
        own = pa.StructArray.from_arrays(
            [pa.array((at - words.bounds[text]).astype(np.int32)), pa.array(seeds.view(np.int64))], ["at", "seed"]
        )
        short = pa.array(hashes[with_seed].astype(np.uint32).view(np.int32))
        parts.append(pa.StructArray.from_arrays([lists_by_text(short, of_word[with_seed], n), lists_by_text(own, text, n)], ["words", "seeds"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("words", pa.list_(pa.int32())), ("seeds", pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())])))]))


def _seeds(text: Column, masks: Sequence[tuple[int, ...]], keep=None) -> Column:
    """``keep``: a broadcast filter."""

    @F.arrow_udf(SEEDS)
    def seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _seeds_of(texts, masks, keep.value if keep else None)

    return seeds.asNondeterministic()(text)  # so that Spark runs it once a row


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Compare the words of a document, from ``shift`` on, with a test item's.
    Returns the first word in the document, the length and the number of equal
    words of all that lies in windows with few enough substitutions. An item
    shorter than a window has to be there unchanged."""
    window, changed = (WINDOW, SUBSTITUTIONS) if len(item) >= WINDOW else (len(item), 0)
    if len(item) < PHRASE and len(item) != len(doc):
        return None
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    same = doc[first + shift : last + shift] == item[first:last]
    if len(same) < window:
        return None
    sums = np.concatenate(([0], np.cumsum(same)))
    good = np.flatnonzero(sums[window:] - sums[:-window] >= window - changed)
    if not len(good):
        return None
    start, end = int(good[0]), int(good[-1]) + window
    return first + shift + start, end - start, int(sums[end] - sums[start])


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [best_overlap(*r) for r in zip(rows["words"], rows["item_words"], rows["shift"])]
        kept = [x is not None for x in found]
        out = pd.DataFrame([x for x in found if x], columns=["first_word", "n_words", "n_same"], dtype="int64")
        yield pd.concat([rows.loc[kept, ["row", "doc_id", "key", "item_id"]].reset_index(drop=True), out], axis=1)


def row_key(id: Column, text: Column) -> Column:
    return F.xxhash64(id, text)


def contaminated(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Overlaps of documents with test items (both with their text in
    ``text_col``): for each row of ``docs`` and each item, its longest one as
    ``doc_id``, ``item_id``, ``first_word`` in the document, ``n_words`` and
    ``n_same``, the number of equal words; also ``key``, the row's ``row_key``.

    Words are runs of letters and digits; the case of A-Z doesn't matter. An item of
    fewer than WINDOW words is found where it stands unchanged, and one of fewer
    than PHRASE words where it is the whole document. Null and empty texts match
    nothing.
    """
    tests = tests.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"), F.regexp_count(text_col, F.lit(WORD)).alias("n"))
    short = tests.where(F.col("n").between(1, WINDOW - 1))
    runs = [tuple(range(r.n)) for r in short.select("n").distinct().orderBy("n").collect()]
    items = tests.where(F.col("n") >= WINDOW).select("item_id", _seeds(F.col("text"), MASKS).alias("own"))
    if runs:
        items = items.unionByName(short.select("item_id", _seeds(F.col("text"), runs).alias("own")))
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "own.words", "own.seeds"), "test-seeds")
    item_seeds = items.select("item", F.explode("seeds").alias("s")).select("item", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed"))
    keep = docs.sparkSession.sparkContext.broadcast(BitFilter.of(item_seeds.select("seed")))

    key = row_key(F.col(id_col), F.col(text_col)).alias("key")
    suspects = docs.select(F.col(id_col).alias("doc_id"), key, _seeds(F.col(text_col), [*MASKS, *runs], keep).alias("own"))
    suspects = suspects.where(F.size("own.seeds") > 0)
    suspects = stored(suspects.select(F.monotonically_increasing_id().alias("row"), "doc_id", "key", "own.words", "own.seeds"), "suspects")

    hits = suspects.select("row", F.explode("seeds").alias("s")).select("row", F.col("s.at").alias("at"), F.col("s.seed").alias("seed"))
    hits = hits.join(item_seeds, "seed").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = hits.join(suspects.drop("seeds"), "row").join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    schema = "row long, doc_id long, key long, item_id long, first_word long, n_words long, n_same long"
    found = hits.select("row", "doc_id", "key", "item_id", "words", "item_words", "shift").mapInPandas(_verified, schema)
    best = F.max_by(F.struct("first_word", "n_words", "n_same"), F.struct("n_same", -F.col("first_word"))).alias("best")
    return found.groupBy("row", "doc_id", "key", "item_id").agg(best).select("doc_id", "item_id", "best.*", "key")


def without_contaminated(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with a test item."""
    # stored, its size is known beforehand: if small it is broadcast, and no text moves for this join
    leaked = stored(contaminated(docs, tests, id_col, text_col).select("key").distinct(), "contaminated")
    return docs.join(leaked, row_key(docs[id_col], docs[text_col]) == leaked["key"], "left_anti")


def benchmark_overlaps(spark, tables: str) -> DataFrame:
    """Passages of the benchmark table in the documents table."""
    docs, tests = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, tests).drop("key")
