"""Rules that tell text from junk, without labels.

Fixed rules reject texts that are very short or repeat themselves. Beyond these,
each document is compared with its language: how its characters spread over a few
classes (shouting, symbols, number tables), and how often it uses the language's
common words (word lists, foreign or scrambled text, one word repeated). Both are
Jensen-Shannon distances between the document's histogram and the language's. A
short text strays from the histogram by chance, so it needs a minimum length, and
the fewer its words the further its common words may lie off.

The histograms of a language come from all its documents. These are dealt into
groups by content, so that copies meet in one group, and each value is the median
of the groups. Even a third of a corpus that repeats one text doesn't bend it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import AS_WRITTEN, SPACED, Texts, Words, find_words, hash_words, rolling_in_texts, slices

#: Fixed rules: fewest words, and the greatest percentage of words in repeated windows.
FEWEST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
SYMBOLS = "#*$%&|<>"

#: A common word makes up at least this share of a language's words.
COMMON = 0.005
#: A language with fewer words has no histograms.
LANGUAGE_WORDS = 10_000
GROUPS = 16
#: The greatest distances of a good text, and the words it needs to be judged by them.
CLASSES_FAR, CLASSES_FROM = 0.3, 30
WORDS_FAR, WORDS_FROM = 0.15, 50

#: Classes: small, capital and other letters, digits, white space, punctuation, other symbols.
CLASSES = 7
_INSIDE = CLASSES  # further bytes of a character


def _classes() -> np.ndarray:
    table = np.full(256, 6, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = 0
    table[ord("A") : ord("Z") + 1] = 1
    table[0x80:0xC0] = _INSIDE
    table[0xC0:] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[[ord(c) for c in " \t\n\v\f\r"]] = 4
    table[[ord(c) for c in ".,;:!?'\"()-"]] = 5
    return table


CLASS = _classes()


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    out = np.zeros(len(bounds) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], dtype=np.int64)
    return out


def class_counts(texts: Texts) -> np.ndarray:
    """The characters of each class in each text."""
    kinds = CLASS[texts.data]
    return np.column_stack([_sums(kinds == k, texts.offsets) for k in range(CLASSES)])


def repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """For each text, its words in windows of WINDOW words that it has more than once."""
    windows, at = rolling_in_texts(hashes, words, tuple(range(WINDOW)))
    text = np.searchsorted(words.bounds, at, side="right") - 1
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    edges = np.zeros(len(hashes) + 1, dtype=np.int32)
    edges[twice] += 1
    edges[twice + WINDOW] -= 1
    return _sums(np.cumsum(edges[:-1]) > 0, words.bounds)


def repeated_lines(texts: Texts) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    data = texts.data.tobytes()
    lines = ([line for line in data[a:b].split(b"\n") if line.strip()] for a, b in zip(texts.offsets, texts.offsets[1:]))
    return np.array([len(own) - len(set(own)) for own in lines], dtype=np.int64)


def distances(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance, 0 to 1, of each row's histogram from ``shares``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + shares) / 2
    bits = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    return np.sqrt(np.maximum(bits(p) + bits(np.broadcast_to(shares, p.shape)), 0) / 2)


@dataclass
class Language:
    """``words``: sorted hashes of the common words. ``word_shares`` has their
    shares, and last that of all other words."""

    words: np.ndarray
    word_shares: np.ndarray
    class_shares: np.ndarray

    def word_counts(self, hashes: np.ndarray, words: Words) -> np.ndarray:
        """How often each text has each common word, and last all others."""
        k = len(self.words)
        at = np.minimum(np.searchsorted(self.words, hashes), max(k - 1, 0))
        at = np.where(self.words[at] == hashes, at, k) if k else np.zeros(len(hashes), np.int64)
        n = len(words.bounds) - 1
        return np.bincount(words.text_of_word() * (k + 1) + at, minlength=n * (k + 1)).reshape(n, k + 1)

    def noise(self, n_words: np.ndarray) -> np.ndarray:
        """How far a text of so many words drawn from the language lies off, about."""
        return np.sqrt(len(self.words) / (8 * np.log(2) * np.maximum(n_words, 1)))


def _only(texts: Texts, words: Words, hashes: np.ndarray, own: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some of the texts."""
    mine = own[words.text_of_word()]
    bounds = np.append(0, np.cumsum(np.diff(words.bounds)[own]))
    return Words(words.starts[mine], words.ends[mine], bounds), hashes[mine]


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Texts, Words, np.ndarray, np.ndarray]]:
    """For slices of (language, text) rows and each language in them: the slice,
    the language's words, their hashes, and which texts are its own."""
    names = batch.column(0).cast(pa.string())
    for part in slices(batch.column(1)):
        words = find_words(part, SPACED)
        hashes = hash_words(part, words, AS_WRITTEN)
        coded = names.slice(part.first, len(part.offsets) - 1).dictionary_encode()
        code = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        for i, name in enumerate(coded.dictionary.to_pylist()):
            own = code == i
            yield name, part, *_only(part, words, hashes, own), own


def _candidates(texts: DataFrame) -> dict[str, np.ndarray]:
    """For each language with enough words, those that may be common. A common word
    is frequent in the slices that hold at least half of its places, so only
    frequent words of each slice are counted here."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, _, _, hashes, _ in _by_language(batch):
                found, n = np.unique(hashes, return_counts=True)
                often = n >= COMMON / 2 * len(hashes)
                word, n = pa.array(np.append(found[often].view(np.int64), 0)), np.append(n[often], len(hashes))
                all_ = pa.array(np.arange(len(n)) == len(n) - 1)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n)), all_, word, pa.array(n)], ["lang", "all", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, all boolean, word long, n long").groupBy("lang", "all", "word").agg(F.sum("n").alias("n"))
    sizes = counts.where(F.col("all") & (F.col("n") >= LANGUAGE_WORDS)).select("lang", F.col("n").alias("size"))
    found: dict[str, list[int]] = defaultdict(list)
    # at most 2 / COMMON words for each language
    for r in sizes.join(counts.where(~F.col("all")), "lang", "left").where(F.col("all").isNull() | (F.col("n") >= COMMON / 2 * F.col("size"))).collect():
        found[r.lang] += [] if r.word is None else [r.word]
    return {name: np.sort(np.array(words, dtype=np.int64).view(np.uint64)) for name, words in found.items()}


def _group(hashes: np.ndarray, words: Words) -> np.ndarray:
    """A group for each text, by the least hash of its runs of three words: copies
    and near copies mostly have the same."""
    runs, at = rolling_in_texts(hashes, words, (0, 1, 2))
    least = np.full(len(words.bounds) - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, np.searchsorted(words.bounds, at, side="right") - 1, runs)
    # the least of many hashes has small leading bits, so the last ones decide
    return (least % np.uint64(GROUPS)).astype(np.int64)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, Language]:
    """The histograms of all languages with at least LANGUAGE_WORDS words."""
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    candidates = _candidates(texts)
    shared = texts.sparkSession.sparkContext.broadcast({n: Language(w, np.zeros(0), np.zeros(0)) for n, w in candidates.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part, words, hashes, own in _by_language(batch):
                if name in shared.value:
                    counts = np.hstack([shared.value[name].word_counts(hashes, words), class_counts(part)[own]])
                    np.add.at(totals.setdefault(name, np.zeros((GROUPS, counts.shape[1]), np.int64)), _group(hashes, words), counts)
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(found.ravel()[at])], ["lang", "at", "n"])

    totals = {name: np.zeros((GROUPS, len(words) + 1 + CLASSES)) for name, words in candidates.items()}
    for r in texts.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect():
        totals[r.lang].ravel()[r.at] = r.n
    return {name: _language(words, totals[name]) for name, words in candidates.items()}


def _language(words: np.ndarray, totals: np.ndarray) -> Language:
    def median(counts: np.ndarray) -> np.ndarray:
        counts = counts[counts.sum(axis=1) > 0]
        shares = np.median(counts / counts.sum(axis=1, keepdims=True), axis=0)
        return shares / max(shares.sum(), 1e-9)

    k = len(words)
    shares = median(totals[:, : k + 1])
    common = np.flatnonzero(shares[:k] >= COMMON)
    return Language(words[common], np.append(shares[common], 1 - shares[common].sum()), median(totals[:, k + 1 :]))


MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "class_distance": "double",
    "word_distance": "double",
    "far": "boolean",
}


def _compared(languages: list[Language], words: Words, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two distances of each text from the language that is nearest, and
    whether they are too great."""
    n = np.diff(words.bounds)
    best = np.full((3, len(n)), np.inf)
    for language in languages:
        by_class, by_word = distances(classes, language.class_shares), distances(language.word_counts(hashes, words), language.word_shares)
        far = (n >= CLASSES_FROM) & (by_class > CLASSES_FAR) | (n >= WORDS_FROM) & (by_word > WORDS_FAR + language.noise(n))
        nearer = (far < best[2]) | (far == best[2]) & (by_class + by_word < best[0] + best[1])
        best = np.where(nearer, [by_class, by_word, far], best)
    return best[0], best[1], best[2] == 1


def _measures(spark: SparkSession, lang: Column, text: Column, languages: dict[str, Language]) -> Column:
    shared = spark.sparkContext.broadcast(languages)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in MEASURES.items())}>")
    def measures(lang: pa.Array, text: pa.Array) -> pa.Array:
        parts = []
        for part in slices(text):
            words = find_words(part, SPACED)
            hashes = hash_words(part, words, AS_WRITTEN)
            starts = CLASS[part.data] != _INSIDE
            symbols = np.isin(part.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
            counts = [np.diff(words.bounds), _sums(starts & SPACED[part.data], part.offsets), _sums(symbols, part.offsets)]
            counts += [repeated_lines(part), repeated_words(hashes, words)]
            classes = class_counts(part)
            by_class, by_word, far = np.full(len(classes), np.nan), np.full(len(classes), np.nan), np.zeros(len(classes), bool)
            names = np.array(lang.slice(part.first, len(classes)).to_pylist(), dtype=object)
            for name in set(names):
                near = list(shared.value.values()) if name is None else [shared.value[name]] if name in shared.value else []
                own = np.array([n == name for n in names])
                if near:
                    by_class[own], by_word[own], far[own] = _compared(near, *_only(part, words, hashes, own), classes[own])
            arrays = [pa.array(c) for c in counts] + [pa.array(by_class, from_pandas=True), pa.array(by_word, from_pandas=True), pa.array(far)]
            parts.append(pa.StructArray.from_arrays(arrays, list(MEASURES)))
        return pa.concat_arrays(parts)

    return measures.asNondeterministic()(lang, text)  # so that Spark runs it once a row


def judge(docs: DataFrame, languages: dict[str, Language], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """What the rules find in each row's text, and whether it is ``kept``.

    Returns ``doc_id``; ``n_words``, between white space; ``word_chars``, their
    characters; ``n_symbols``, the characters of SYMBOLS; ``n_dup_lines``, lines with
    a word that equal an earlier one; ``n_repeat_words``, words in windows of WINDOW
    words that the text has more than once; ``base_failed``, whether the fixed rules
    reject it; ``kept``; and the distances from the language.

    A null text counts as empty. A document without a language is compared with
    the nearest of all. One whose language has no histograms has null distances
    and only the fixed rules to pass.
    """
    found = _measures(docs.sparkSession, F.col(lang_col).cast("string"), F.col(text_col), languages)
    rows = docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(*base, failed.alias("base_failed"), (~failed & ~F.col("far")).alias("kept"), "class_distance", "word_distance")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the documents table by the histograms of its own languages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge(docs, fit(docs))
