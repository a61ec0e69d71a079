"""Compare two copies of a table by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.storage import JSON_OPTIONS
from clickflow.sources.workspace import new_run, publish_run, stored

DIFFERENCES = "differences"


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns by name and value. Nulls differ from empty
    texts, also within structs and arrays. It is never null, and says so: else a
    join would compute it twice, once to leave nulls out."""
    return F.coalesce(F.md5(F.to_json(F.struct(*sorted(df.columns)), JSON_OPTIONS)), F.lit(""))


def compare_copies(new: DataFrame, old: DataFrame, out_root: str) -> DataFrame:
    """Per landing folder: the rows of both copies, how many match, how many of
    ``new`` are ``missing`` from the match and how many of ``old`` are ``extra``.

    Rows match when all columns are equal, and repeats count: of n equal rows in
    one copy and m in the other the smaller number match. Rows without a match
    are stored with their side and how often each occurs, below ``out_root``, where
    ``published_run`` finds those of the newest comparison.
    Only digests are shuffled to find them, and only their folders are then read in full.
    Of the digests, only those without a match are kept; matches are added up by folder.
    """
    sides = [df.select(BATCH_COLUMN, row_digest(df).alias("digest"), F.lit(n).alias("n"), F.lit(1 - n).alias("o")) for df, n in ((new, 1), (old, 0))]
    counts = sides[0].union(sides[1]).groupBy(BATCH_COLUMN, "digest").agg(F.sum("n").alias("n"), F.sum("o").alias("o"))
    unless_equal = F.when(F.col("n") != F.col("o"), F.col("digest")).alias("digest")
    matched = F.sum(F.least("n", "o")).alias("matched")
    counts = stored(counts.groupBy(BATCH_COLUMN, unless_equal).agg(F.sum("n").alias("n"), F.sum("o").alias("o"), matched), "copy-digests")
    run = new_run(out_root)
    for side, df, times in (("missing", new, F.col("n") - F.col("o")), ("extra", old, F.col("o") - F.col("n"))):
        without_match = counts.select(BATCH_COLUMN, "digest", times.alias("times")).where("times > 0")
        # by name, so that a table stored by folder is read only there
        names = [r[0] for r in without_match.select(BATCH_COLUMN).distinct().collect()]
        rows = df.where(F.col(BATCH_COLUMN).isin(names) | (F.col(BATCH_COLUMN).isNull() & F.lit(None in names)))
        rows = rows.withColumn("digest", row_digest(df)).join(without_match.drop(BATCH_COLUMN), "digest").dropDuplicates(["digest"])
        rows.drop("digest").write.parquet(f"{run}/{DIFFERENCES}/side={side}")
    publish_run(new.sparkSession, run)
    folders = counts.groupBy(BATCH_COLUMN).agg(F.sum("n").alias("new_rows"), F.sum("o").alias("old_rows"), F.sum("matched").alias("matched"))
    missing, extra = F.col("new_rows") - F.col("matched"), F.col("old_rows") - F.col("matched")
    return folders.select("*", missing.alias("missing"), extra.alias("extra"), ((missing == 0) & (extra == 0)).alias("same"))
