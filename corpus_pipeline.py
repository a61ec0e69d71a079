"""Turn raw documents into a training corpus.

Five stages, each on all that the one before it kept: drop toxic documents, drop
bad ones, keep one of each group of near-duplicates, drop documents that share
a passage with a test set, and mix the sources to their weights. Between two
stages the documents are stored as Parquet in the session's shared folder.

All columns of the documents are kept, whatever else there is beside ``doc_id``,
``text``, ``lang`` and ``source``, and any value may be null. An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import decontamination, mixing, quality, simhash, toxicity
from clickflow.sources.workspace import stored

#: Weights of the sources in the mix, in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold. Null
    and empty texts are not toxic; without labels of both classes all have one score."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, labels, toxicity.fit(docs, labels))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score as good text. A null text scores as an empty one."""
    return quality.good_documents(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by three differing bits or fewer
    between fingerprints of three-word shingles: the one with the smallest id, and of
    rows that repeat an id one by content. Texts without words are one group."""
    return simhash.one_per_group(docs, words=3, most=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no passage with the benchmark. A short item counts
    where it stands unchanged; null and empty texts share nothing."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources have their weights: a row for each time
    a document is taken, with its shard and its place in it. A null source is one of
    its own; texts without words are never taken."""
    return mixing.mix(docs, mixing.cycling(*SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
