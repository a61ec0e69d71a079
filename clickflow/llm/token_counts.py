"""Token totals by source, language and tokenizer version, kept up by deltas.

A batch of changes says which texts were added and which were taken away; a
revised text is both, its old form taken away and its new one added. Texts are
counted where they lie, and only their signed sums by group reach the totals, so
a batch costs what its changes cost however large the corpus is. Each batch is
committed under its id together with the new totals: running it again, after a
failure or by mistake, changes nothing.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.workspace import current_state, fresh_dir, record_state

#: How texts are cut before their pieces are encoded.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer's own matcher fails on very long white space.
LONG_SPACE = re.compile(r"\s{2000}")

TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, bytes long"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-pair vocabulary in the rank format of tiktoken. ``version`` names
    it in the totals; the driver reads the file and sends it to the tasks."""

    version: str
    ranks: bytes

    @classmethod
    def read(cls, name: str = "byte_bpe_50k", folder: str | None = None) -> Tokenizer:
        """Read ``name``.tiktoken from a folder, TOKENIZER_DIR by default."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as f:
            return cls(name, f.read())


@lru_cache(maxsize=2)
def _encodings(tokenizer: Tokenizer) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The tokenizer, and one that takes a whole text for a single piece."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizer.ranks.splitlines())}
    return tuple(tiktoken.Encoding(tokenizer.version, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PIECES, "(?s:.+)"))


def count_tokens(text: str, tokenizer: Tokenizer) -> int:
    encoding, whole = _encodings(tokenizer)
    if LONG_SPACE.search(text):
        return sum(len(whole.encode_ordinary(piece)) for piece in regex.findall(PIECES, text))
    return len(encoding.encode_ordinary(text))


def tokens(text: Column, tokenizer: Tokenizer, spark: SparkSession) -> Column:
    """The number of tokens of each text; a null has none."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([count_tokens(t.as_py() or "", shared.value) for t in texts], pa.int64())

    return counted(text)


def deltas(changes: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Signed sums of a batch of ``changes``: rows with ``text``, ``source``, ``lang``
    and ``change``, 1 for a text that is added and -1 for one taken away. A null
    text counts as an empty document; a null source or language is a group."""
    sign = F.col("change").cast("long")
    rows = changes.select(
        "source", "lang", F.lit(tokenizer.version).alias("tokenizer"), sign.alias("documents"),
        (sign * tokens(F.col("text"), tokenizer, changes.sparkSession)).alias("tokens"),
        (sign * F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"),
    )
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "lang", "tokenizer").agg(*(F.sum(c).alias(c) for c in ("documents", "tokens", "bytes")))


def _state(spark: SparkSession, rollup: str) -> dict:
    return json.loads(current_state(spark, rollup) or '{"totals": null, "batches": []}')


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """The totals after all committed batches: ``source``, ``lang``, ``tokenizer``,
    ``documents``, ``tokens`` and ``bytes``. Groups without documents are gone."""
    path = _state(spark, rollup)["totals"]
    rows = spark.read.schema(TOTALS).parquet(path) if path else spark.createDataFrame([], TOTALS)
    return rows.where("documents != 0 or tokens != 0")


def commit(changes: DataFrame, batch: str, rollup: str, tokenizer: Tokenizer) -> bool:
    """Add a batch of changes to the totals kept in the folder ``rollup``, unless a
    batch of this id is already in them; says whether it was added.

    New totals are written beside the old ones, and then one small record names
    them and the batches they hold. Until it stands, readers see the old totals.
    Of two writers at the same time one fails and can try again.
    """
    spark = changes.sparkSession
    state = _state(spark, rollup)
    if batch in state["batches"]:
        return False
    path = fresh_dir(spark, "token-totals")
    _summed(totals(spark, rollup).union(deltas(changes, tokenizer))).coalesce(1).write.parquet(path)
    record_state(spark, rollup, json.dumps({"totals": path, "batches": [*state["batches"], batch]}))
    return True


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of the documents table, committed as one batch."""
    rollup = fresh_dir(spark, "token-rollup")
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("change", F.lit(1))
    commit(docs, "all documents", rollup, Tokenizer.read())
    return totals(spark, rollup)
