"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant, in which each word that followed it is a customer. Customers sit at tables, and each table is itself a
customer of the one parent restaurant that all contexts share, whose own tables
draw on a uniform base. A word's probability in a context is what its customers
there have beyond the discount of their tables, plus what the tables pass on
from the parent. How many tables a word has is not observed: it is sampled by
Gibbs sweeps, each of which seats all customers anew given the state of the sweep
before, and predictions use the average of several seatings in the last.

All words and pairs of words of the corpus count. Restaurants are dealt to
buckets of bounded size by their word, and each bucket is stored packed in one row.
Seatings are never stored: a bucket's random numbers follow from its number, so
any task can seat its customers again, and a sweep only leaves sums for each word.
To be scored, the pairs of all texts go to the buckets of their restaurants.

Tasks know the most frequent words, whose number is fixed. Of any other word they
know its restaurant, but not how often it is served elsewhere. So where it has
customers of its own, its small share from the parent is the average of such words;
where it has none, its own share is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.labelled import fold
from clickflow.llm.words import SPACED, find_words, hash_words, lists_by_text, mix, slices
from clickflow.sources.workspace import stored

#: Words that tasks hold in memory, at most.
LEXICON = 1 << 19
#: Tokens whose pairs share a bucket, about, and those that a task packs at once.
BUCKET, CHUNK = 1 << 21, 1 << 20
#: Sweeps over all customers, and the seatings in the last one that are averaged.
SWEEPS, DRAWS = 3, 3
STRENGTH = 1.0
FOLDS, HELD_OUT = 7, 2

#: The token behind a text's last word.
END = np.uint64(0x656E64206F662074)
#: Marks the ids of words that are not in the lexicon.
SIGN = np.uint64(1 << 63)


def tokens_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a column of texts: the hashes of all tokens, and the bounds
    of the texts. Each text ends with END."""
    for part in slices(texts):
        words = find_words(part, SPACED)
        n = len(words.bounds) - 1
        tokens = np.insert(hash_words(part, words), words.bounds[1:], END)
        yield tokens, words.bounds + np.arange(n + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, a hash, and ``n`` for all tokens of the one column of ``texts``."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for tokens, _ in tokens_of(batch.column(0)):
                held.append(tokens)
                if sum(map(len, held)) >= 2 * CHUNK:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bin(value: Column) -> Column:
    """Thirty-seconds of a power of two."""
    return F.floor(F.log2(value) * 32)


def lowest_bin(bins: DataFrame, most: int) -> int:
    """The lowest bin so that at most ``most`` rows are in it or above, given
    the one column of the rows' bins."""
    bins = bins.toDF("bin").groupBy("bin").agg(F.count("*").alias("n")).dropna().collect()
    total = 0
    for r in sorted(bins, key=lambda r: -r["bin"]):
        total += r.n
        if total > most:
            return r["bin"] + 1
    return -(2**31)


def discount_for(once: int, twice: int) -> float:
    """The discount that the numbers of things seen once and twice suggest."""
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once + twice else 0.5


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish one after the other and return the number
    of tables. ``new``: the weight of a new table for the dish, against the
    number of those seated less the discount of their tables. From the 33rd on,
    customers come in parties of an eighth of those seated, for whom the chance
    of a new table stays the same."""
    tables = (customers > 0).astype(np.int64)
    seated = tables.copy()
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        party = np.minimum(np.maximum(1, seated[open_] // 8 * (seated[open_] >= 32)), customers[open_] - seated[open_])
        old = seated[open_] - discount * tables[open_]
        tables[open_] += rng.binomial(party, new[open_] / (new[open_] + old))
        seated[open_] += party
        open_ = open_[seated[open_] < customers[open_]]
    return tables


#: Leading bits of a hash that say where in the lexicon to look for it.
_LEADING = 21


@dataclass
class Lexicon:
    """The most frequent words in the order of their hashes, with their counts.
    It only saves joins: what is not in it is looked up in stored tables."""

    word: np.ndarray
    count: np.ndarray

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.searchsorted(self.word, np.arange(1 << _LEADING, dtype=np.uint64) << np.uint64(64 - _LEADING)).astype(np.int32)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token's word, or -1."""
        last = len(self.word) - 1
        if last < 0:
            return np.full(len(tokens), -1)
        at = np.minimum(self._starts[tokens >> np.uint64(64 - _LEADING)], last)
        before = np.flatnonzero(self.word[at] < tokens)
        while len(before):
            at[before] += 1
            before = before[at[before] <= last]
            before = before[self.word[at[before]] < tokens[before]]
        at = np.minimum(at, last)
        return np.where(self.word[at] == tokens, at, -1).astype(np.int64)

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token's word, or a negative number made of its hash."""
        at = self.find(tokens)
        return np.where(at >= 0, at, (tokens | SIGN).view(np.int64))

    def contexts(self, ids: np.ndarray) -> np.ndarray:
        """Given the ids of consecutive tokens, that of the token before each.
        Before the first token stands the END of another text."""
        return np.append(self.ids(np.array([END])), ids[:-1])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as the steps between them, compressed with bytes of equal
    weight side by side, since those of great weight are mostly zero. The first
    byte says how many bytes a step has."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    steps = (steps << 1 ^ steps >> 63).view(np.uint64)  # small for small steps down, too
    width = next(w for w in (1, 2, 4, 8) if steps.max(initial=0) < 1 << 8 * w)
    planes = steps.astype(f"u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(pa.decompress(data[1:], decompressed_size=width * size, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(width, size).T).view(f"u{width}").ravel().astype(np.uint64)
    return np.cumsum(steps >> np.uint64(1) ^ -(steps & np.uint64(1))).view(np.int64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, values, size).astype(np.float64)  # without values, it would count


MESSAGE = "bucket int, size int, context binary, word binary, n binary, text binary, keys binary"


def _message(bucket: int, context: np.ndarray, word: np.ndarray, n: np.ndarray, text: np.ndarray | None = None, keys: np.ndarray | None = None) -> dict:
    packed = {"context": pack(context), "word": pack(word), "n": pack(n), "text": None, "keys": None}
    if text is not None:
        own, text = np.unique(text, return_inverse=True)
        packed |= {"text": pack(text), "keys": keys[own].tobytes()}
    return {"bucket": int(bucket), "size": len(n), **packed}


@dataclass
class Deal:
    """Which bucket a pair of words belongs to: all of a context share one, unless
    the context is so ``frequent`` that it is dealt to all buckets."""

    lexicon: Lexicon
    buckets: int
    frequent: np.ndarray

    def messages(self, ids: np.ndarray, text: np.ndarray | None = None, keys: np.ndarray | None = None) -> Iterator[dict]:
        """The pairs of consecutive tokens with their numbers, a message for each
        bucket; ``text`` and ``keys`` keep those of different texts apart."""
        context = self.lexicon.contexts(ids)
        for i in range(0, len(ids), _ORDERED):
            yield from self._messages(context[i : i + _ORDERED], ids[i : i + _ORDERED], None if text is None else text[i : i + _ORDERED], keys)

    def _messages(self, context: np.ndarray, word: np.ndarray, text: np.ndarray | None, keys: np.ndarray | None) -> Iterator[dict]:
        spread = np.append(self.frequent, False)[np.where(context >= 0, context, -1)]
        slot = mix(context.view(np.uint64) + np.where(spread, mix(word.view(np.uint64)), np.uint64(0)))
        # one number to sort by: bits of the slot, so that buckets and contexts lie together, of the word, and the place
        order = slot >> np.uint64(40) << np.uint64(40) | (word.view(np.uint64) & np.uint64((1 << 19) - 2)) << np.uint64(21) | np.arange(len(word), dtype=np.uint64)
        order.sort()
        order = order & np.uint64(_ORDERED - 1)
        columns = [c[order] for c in ((context, word) if text is None else (context, word, text))]
        first = _runs(*columns)
        n = np.diff(np.append(first, len(word)))
        context, word, *text = (c[first] for c in columns)
        bucket = (slot[order[first]] >> np.uint64(40)) * np.uint64(self.buckets) >> np.uint64(24)
        starts = _runs(bucket)
        for a, b in zip(starts, np.append(starts[1:], len(bucket))):
            yield _message(bucket[a], context[a:b], word[a:b], n[a:b], *(t[a:b] for t in text), *([keys] if text else []))


#: Tokens that are sorted at once.
_ORDERED = 1 << 22


def _messages(texts: DataFrame, deal, by_text: bool) -> DataFrame:
    """The pairs of all (key, text) rows in messages to their buckets."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            ids, text, keys = map(np.concatenate, zip(*held))
            rows = deal.value.messages(ids, text, keys) if by_text else deal.value.messages(ids)
            return pa.RecordBatch.from_pylist(list(rows), schema=MESSAGE_SCHEMA)

        size = n_texts = 0
        for batch in batches:
            keys, row = batch.column(0).to_numpy(), 0
            for tokens, bounds in tokens_of(batch.column(1)):
                n = len(bounds) - 1
                text = np.repeat(np.arange(n_texts, n_texts + n), np.diff(bounds))
                held.append((deal.value.lexicon.ids(tokens), text, keys[row : row + n]))
                size, n_texts, row = size + len(tokens), n_texts + n, row + n
                if size >= CHUNK:
                    yield packed()
                    held, size, n_texts = [], 0, 0
        if held:
            yield packed()

    return texts.mapInArrow(send, MESSAGE)


MESSAGE_SCHEMA = pa.schema([(name, {"int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in MESSAGE.split(", "))])


def _pairs(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of some messages: contexts, words and numbers."""
    columns = [[unpack(r[name], r["size"]) for r in rows] for name in ("context", "word", "n")]
    return tuple(np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)


def _merged(group: pa.Table) -> pa.Table:
    context, word, n = _pairs(group.to_pylist())
    order = np.lexsort([word, context])
    context, word = context[order], word[order]
    first = _runs(context, word)
    n = np.add.reduceat(n[order], first)
    row = _message(group["bucket"][0].as_py(), context[first], word[first], n)
    return pa.Table.from_pylist([row | {"once": int((n == 1).sum()), "twice": int((n == 2).sum())}], schema=RESTAURANTS)


RESTAURANTS = pa.schema([*MESSAGE_SCHEMA, ("once", pa.int64()), ("twice", pa.int64())])


@dataclass
class Parent:
    """The parent restaurant. How many tables a word has depends only on its
    number of customers: ``tables`` has the average for a ``grid`` of numbers."""

    discount: float
    new: float
    total: float
    grid: np.ndarray
    tables: np.ndarray

    def probability(self, customers: np.ndarray) -> np.ndarray:
        return (customers - self.discount * np.interp(customers, self.grid, self.tables) + self.new) / self.total


def seat_parent(customers: np.ndarray, words: np.ndarray, discount: float, rng: np.random.Generator) -> Parent:
    """Seat ``words[i]`` words with ``customers[i]`` customers each. A new table's
    weight depends on the number of all tables, so this takes a few rounds."""
    grid = np.unique(np.concatenate((np.arange(65), np.geomspace(64, max(65, customers.max(initial=1)), 200).astype(np.int64))))
    tables = words.sum()
    for _ in range(4):
        new = (STRENGTH + discount * tables) / (words.sum() + 1)
        drawn = seat(np.repeat(grid, 64), np.full(64 * len(grid), new), discount, rng).reshape(-1, 64).mean(axis=1)
        tables = (np.interp(customers, grid, drawn) * words).sum()
    return Parent(discount, (STRENGTH + discount * tables) / (words.sum() + 1), STRENGTH + (customers * words).sum(), grid, drawn)


@dataclass
class State:
    """What customers are seated by: for each word of the lexicon its customers and
    tables as a context (``count`` and ``after``) and its probability in the
    parent; and the average probability of all ``other`` words."""

    count: np.ndarray
    after: np.ndarray
    known: np.ndarray
    other: float
    parent: Parent
    discount: float
    sweep: int

    def from_parent(self, word: np.ndarray) -> np.ndarray:
        known, p = np.flatnonzero(word >= 0), np.full(len(word), self.other)
        p[known] = self.known[word[known]]
        return p


class Restaurants:
    """Those of one bucket. Of a word in the lexicon a bucket may have only a part
    of the customers, so their sums are in the state; all others are here."""

    def __init__(self, rows: list[dict], state: State):
        self.state = state
        self.context, self.word, self.n = _pairs(rows)
        self.starts = _runs(self.context)
        self.bucket = rows[0]["bucket"] if rows else 0

    @cached_property
    def _own(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs, and their customers less those that the
        discount takes."""
        keys = self._key(self.context, self.word)
        order = np.argsort(keys)
        return keys[order], (self.n - self.state.discount * self.seated(DRAWS))[order]

    @staticmethod
    def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return mix(context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64))

    @cached_property
    def _here(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The contexts of the bucket with the numbers of their dishes and customers."""
        customers = np.add.reduceat(self.n, self.starts) if len(self.n) else self.n
        return self.context[self.starts], np.diff(np.append(self.starts, len(self.n))), customers

    def _each(self, context: np.ndarray, in_lexicon: np.ndarray, here: np.ndarray) -> np.ndarray:
        """A value for each context, from the lexicon's or those of the bucket."""
        known, values = context >= 0, np.zeros(len(context))
        values[known] = in_lexicon[context[known]]
        own, others = self._here[0], context[~known]
        if len(own):
            at = np.minimum(np.searchsorted(own, others), len(own) - 1)
            values[~known] = np.where(own[at] == others, here[at], 0)
        return values

    def tables_after(self, context: np.ndarray) -> np.ndarray:
        """The tables of a restaurant; one for each dish where it isn't in the lexicon."""
        return self._each(context, self.state.after, self._here[1])

    def customers(self, context: np.ndarray) -> np.ndarray:
        return self._each(context, self.state.count, self._here[2])

    def seated(self, draws: int) -> np.ndarray:
        """Seat all customers anew: each dish's tables, averaged over ``draws``."""
        tables, several = np.ones(len(self.n)), np.flatnonzero(self.n > 1)
        if len(several):
            new = (STRENGTH + self.state.discount * self.tables_after(self.context[several])) * self.state.from_parent(self.word[several])
            rng = np.random.default_rng([self.state.sweep, self.bucket])
            tables[several] = np.mean([seat(self.n[several], new, self.state.discount, rng) for _ in range(draws)], axis=0)
        return tables

    def probabilities(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair its probability from the restaurant's own customers, the
        share that goes to the parent, and whether the restaurant has the word."""
        keys, rest = self._own
        wanted = self._key(context, word)
        has, own = np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
        if len(keys):
            order = np.argsort(wanted)  # neighbours are then found close together, in the processor's cache
            at = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
            has[order] = keys[at] == wanted[order]
            own[order] = rest[at]
        total = STRENGTH + self.customers(context)
        return np.where(has, own, 0) / total, (STRENGTH + self.state.discount * self.tables_after(context)) / total, has


TABLES = "id long, after double, before double, n long"


def _tables(restaurants: DataFrame, state, first: bool) -> DataFrame:
    """For each ``id`` of a word the tables in its own restaurant, ``after`` (only
    if it is in the lexicon), those that serve it in all, ``before``, and their
    customers, ``n``. Either the ``first`` table of every dish, or those that a new
    seating adds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = Restaurants([row], state.value if state else None)
                tables = np.ones(len(own.n)) if first else own.seated(1) - 1
                some = np.flatnonzero(tables)
                context, word, tables = own.context[some], own.word[some], tables[some]
                ids, at = np.unique(np.concatenate([context[context >= 0], word]), return_inverse=True)
                n = np.count_nonzero(context >= 0)
                after, before = _sums(at[:n], tables[context >= 0], len(ids)), _sums(at[n:], tables, len(ids))
                customers = _sums(at[n:], own.n[some], len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(after), pa.array(before), pa.array(customers)], ["id", "after", "before", "n"])

    sums = restaurants.mapInArrow(count, TABLES).groupBy("id")
    return sums.agg(*[F.sum(c).alias(c) for c in ("after", "before", "n")])


def _in_lexicon(tables: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    own = tables.where("id >= 0").toArrow()
    after, before = np.zeros(size), np.zeros(size)
    after[own["id"].to_numpy()], before[own["id"].to_numpy()] = own["after"].to_numpy(), own["before"].to_numpy()
    return after, before


@dataclass
class Model:
    """``tokens`` and ``words`` are the numbers of training tokens and of distinct
    words. ``rare`` has the words that are not in the lexicon: ``word``, an id,
    ``n``, and ``alone``, the log10 of its probability in the parent."""

    restaurants: DataFrame
    rare: DataFrame
    tokens: int
    words: int
    deal: Deal
    state: State


def fit(texts: DataFrame, lexicon: int = LEXICON, bucket: int = BUCKET, seed: int = 0) -> Model:
    """Fit a model to the one column of ``texts``. All words have restaurants and
    all pairs count; ``lexicon`` and ``bucket`` only bound what is held in memory."""
    spark, rng = texts.sparkSession, np.random.default_rng(seed)
    counts = stored(count_words(texts), "word-counts")
    tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lowest = lowest_bin(counts.select(_bin(F.col("n"))), lexicon)
    top = counts.where(_bin(F.col("n")) >= lowest).toArrow()
    word, count = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    by_hash = np.argsort(word)
    lexicon = Lexicon(word[by_hash], count[by_hash])
    deal = Deal(lexicon, max(1, round(tokens / bucket)), lexicon.count > bucket // 8)

    messages = _messages(texts.select(F.lit(0).cast("long"), texts[0]), spark.sparkContext.broadcast(deal), by_text=False)
    restaurants = stored(messages.groupBy("bucket").applyInArrow(_merged, f"{MESSAGE}, once long, twice long"), "restaurants")
    once, twice = restaurants.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice")]).first()
    first = stored(_tables(restaurants, None, first=True), "first-tables")
    discount = discount_for(once, twice)
    parent_discount = discount_for(*first.agg(F.count_if(F.col("before") == 1), F.count_if(F.col("before") == 2)).first())
    # words that are not in the lexicon, by the number of restaurants that serve them
    others = first.where("id < 0").groupBy(_bin(F.col("before"))).agg(F.avg("before").alias("n"), F.count("*").alias("words")).toArrow()
    others, n_others = others["n"].to_numpy(), others["words"].to_numpy()

    after, before = first_after, first_before = _in_lexicon(first, len(lexicon.word))
    for sweep in range(SWEEPS + 1):
        parent = seat_parent(np.concatenate([before, others]), np.concatenate([np.ones(len(before), np.int64), n_others]), parent_discount, rng)
        other = np.average(parent.probability(others), weights=n_others) if len(others) else parent.probability(np.zeros(1))[0]
        state = State(lexicon.count, after.astype(np.float32), parent.probability(before).astype(np.float32), float(other), parent, discount, seed + sweep)
        if sweep < SWEEPS:
            shared = spark.sparkContext.broadcast(state)
            more_after, more_before = _in_lexicon(_tables(restaurants, shared, first=False), len(lexicon.word))
            shared.unpersist()
            after, before = first_after + more_after, first_before + more_before

    @F.arrow_udf("double")
    def in_parent(before: pa.Array) -> pa.Array:
        return pa.array(np.log10(parent.probability(before.to_numpy(zero_copy_only=False))))

    rare = first.where("id < 0").select(F.col("id").alias("word"), "n", in_parent("before").alias("alone"))
    return Model(restaurants, rare, tokens, n_words, deal, state)


COUNTS = "struct<n_tokens: bigint, n_known: bigint, base: double, rare: array<struct<word: bigint, n: bigint>>>"


def _numbers_by_text(keys: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text its distinct words with their numbers, of the tokens ``at``."""
    text, keys = np.searchsorted(bounds, at, side="right") - 1, keys[at]
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    first = _runs(text, keys)
    n = np.diff(np.append(first, len(text)))
    return lists_by_text(pa.StructArray.from_arrays([pa.array(keys[first]), pa.array(n)], ["word", "n"]), text[first], len(bounds) - 1)


def _text_counts(text: Column, model: Model, spark) -> Column:
    """The sums over each text's tokens that are in the lexicon, and the other
    words with their numbers."""
    lexicon, total = spark.sparkContext.broadcast(model.deal.lexicon), model.tokens + model.words + 1

    @F.arrow_udf(COUNTS)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for tokens, bounds in tokens_of(texts):
                ids = lexicon.value.ids(tokens)
                known = ids >= 0
                count = np.append(lexicon.value.count, 0)[np.where(known, ids, -1)]
                base = np.where(known, np.log10((count + 1) / total), 0.0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base)]
                columns = [pa.array(np.diff(bounds)), *map(pa.array, sums), _numbers_by_text(ids, np.flatnonzero(~known), bounds)]
                parts.append(pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base", "rare"]))
            yield pa.concat_arrays(parts)

    return counts.asNondeterministic()(text)  # so that Spark runs it once a row


PACKED = "part int, keys binary, n binary, scores binary, missing array<struct<key: bigint, word: bigint, n: bigint>>"
SUMS = pa.schema([("key", pa.int64()), ("word", pa.int64()), ("n", pa.int64()), ("score", pa.float64())])


def _summed(keys: np.ndarray, n: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, _sums(at, n, len(keys)).astype(np.int64), _sums(at, scores, len(keys))


def _pair_scores(messages: DataFrame, model: Model) -> DataFrame:
    """For each text's ``key`` the number ``n`` of its tokens and the sum of their
    ``score``s. A row with a ``word`` lacks that word's ``alone``, ``n`` times.

    A text has pairs in many buckets. Each bucket packs its sums for a range of
    keys into one row, and these are added up for each range."""
    state, ranges = messages.sparkSession.sparkContext.broadcast(model.state), model.deal.buckets

    def scores(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        own = Restaurants([r for r in rows if r["text"] is None], state.value)
        found, missing = [], []
        for row in (r for r in rows if r["text"] is not None):
            context, word, n = _pairs([row])
            customers, passed_on, has = own.probabilities(context, word)
            lacks = (word < 0) & ~has
            p = n * np.log10(customers + passed_on * np.where(lacks, 1, state.value.from_parent(word)))
            keys = np.frombuffer(row["keys"], np.int64)[unpack(row["text"], row["size"])]
            found.append(_summed(keys, n, p))
            missing.append(np.stack([keys[lacks], word[lacks], n[lacks]]))
        keys, n, sums = _summed(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3
        lacking = np.concatenate(missing, axis=1) if missing else np.zeros((3, 0), np.int64)
        out = []
        part, part_of_lacking = keys % ranges, lacking[0] % ranges
        for i in np.unique(part):
            at = part == i
            more = [dict(zip(("key", "word", "n"), r)) for r in lacking[:, part_of_lacking == i].T.tolist()]
            out.append({"part": int(i), "keys": keys[at].tobytes(), "n": n[at].tobytes(), "scores": sums[at].tobytes(), "missing": more})
        return pa.Table.from_pylist(out, schema=PACKED_SCHEMA)

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        columns = [np.concatenate([np.frombuffer(r[c], kind) for r in rows]) for c, kind in (("keys", np.int64), ("n", np.int64), ("scores", np.float64))]
        keys, n, sums = _summed(*columns)
        whole = pa.table([keys, pa.nulls(len(keys), pa.int64()), n, sums], SUMS)
        return pa.concat_tables([whole, pa.Table.from_pylist([m | {"score": 0.0} for r in rows for m in r["missing"]], schema=SUMS)])

    restaurants = model.restaurants.select(messages.columns)
    packed = messages.unionByName(restaurants).groupBy("bucket").applyInArrow(scores, PACKED)
    return packed.groupBy("part").applyInArrow(add_up, "key long, word long, n long, score double")


PACKED_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("keys", pa.binary()),
        ("n", pa.binary()),
        ("scores", pa.binary()),
        ("missing", pa.list_(pa.struct([("key", pa.int64()), ("word", pa.int64()), ("n", pa.int64())]))),
    ]
)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of each row's text: ``doc_id``; ``n_tokens``, its words
    and one end; ``n_known``, those seen in training; ``base_score`` by counts
    with one added to each; and ``score`` by the model, which gives all unseen
    words together one word's share of the base. A null text counts as empty.
    Equal texts have equal scores."""
    spark, total = docs.sparkSession, model.tokens + model.words + 1
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"), _text_counts(text, model, spark).alias("own"))
    rows = stored(rows.select("doc_id", "key", "own.*"), "text-counts")
    messages = _messages(docs.select(F.xxhash64(text), text), spark.sparkContext.broadcast(model.deal), by_text=True)
    parts = stored(_pair_scores(messages, model), "pair-scores")

    # words that tasks don't know: all of them count, those without customers in their context also lack their share
    rare = rows.select("key", F.explode("rare").alias("r")).groupBy("key", "r.word").agg(F.max("r.n").alias("times"))
    rare = rare.withColumn("lacks", F.lit(0)).unionByName(parts.where("word is not null").select("key", "word", F.lit(0).alias("times"), F.col("n").alias("lacks")))
    unseen = F.lit(float(np.log10(model.state.parent.probability(np.zeros(1))[0])))
    rare = rare.join(model.rare, "word", "left").select(
        "key",
        F.lit(0).alias("n"),
        (F.col("lacks") * F.coalesce("alone", unseen)).alias("score"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("more_known"),
        (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / total)).alias("more_base"),
    )
    sums = parts.where("word is null").select("key", "n", "score", F.lit(0).alias("more_known"), F.lit(0.0).alias("more_base")).unionByName(rare).groupBy("key")
    # copies of a text are in the scores together, hence the average
    sums = sums.agg((F.sum("score") / F.sum("n")).alias("each"), F.sum("more_known").alias("more_known"), F.sum("more_base").alias("more_base"))
    return rows.join(sums, "key").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        (F.col("base") + F.col("more_base")).alias("base_score"),
        F.round(F.col("each") * F.col("n_tokens"), 6).alias("score"),  # the order of sums differs from run to run
    )


def document_scores(spark, tables: str) -> DataFrame:
    """Score the documents table with a model of those outside one fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    model = fit(docs.where(~held_out).select("text"))
    scores = score(docs, model)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
