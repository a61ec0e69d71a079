"""Which hospitals the same users look at."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import strip_blanks

#: Cells of the tables that a task counts pairs with.
CELLS = 1 << 22


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many users of a batch have both of each two hospitals. A table of users
    by hospitals times itself has these counts, so a user who viewed thousands
    of hospitals is one row of it, not millions of pairs."""
    for batch in batches:
        lists = batch.column(0)
        names, code = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        user = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        users, width = max(1, CELLS // max(1, len(names))), max(1, CELLS // max(1, len(names)))
        for left in range(0, len(names), width):
            shared = np.zeros((min(width, len(names) - left), len(names)), np.float64)
            for i in range(0, len(lists), users):
                own = (user >= i) & (user < i + users)
                table = np.zeros((min(users, len(lists) - i), len(names)), np.float32)
                table[user[own] - i, code[own]] = 1
                shared += table[:, left : left + width].T @ table
            a, b = np.nonzero(shared)
            kept = a + left != b
            a, b = a[kept], b[kept]
            yield pa.RecordBatch.from_arrays([pa.array(names[a + left]), pa.array(names[b]), pa.array(shared[a, b].astype(np.int64))], ["hospital_id", "companion_id", "n"])


def hospital_companions(raw: DataFrame, most: int = 10) -> DataFrame:
    """For each hospital up to ``most`` others by the share of users who viewed both
    among those who viewed either; ties by more shared users, then by id."""
    views = raw.where("type = 'page' and userId is not null").select("userId", strip_blanks("hospitalId").alias("hospital_id"))
    users = views.where("hospital_id != ''").groupBy("userId").agg(F.collect_set("hospital_id").alias("hospitals"))
    viewers = users.select(F.explode("hospitals").alias("hospital_id")).groupBy("hospital_id").agg(F.count("*").alias("viewers"))
    pairs = users.select("hospitals").mapInArrow(_pair_counts, "hospital_id string, companion_id string, n long")
    pairs = pairs.groupBy("hospital_id", "companion_id").agg(F.sum("n").alias("shared_users"))
    pairs = pairs.join(viewers, "hospital_id").join(viewers.toDF("companion_id", "others"), "companion_id")
    similarity = F.col("shared_users") / (F.col("viewers") + F.col("others") - F.col("shared_users"))
    order = Window.partitionBy("hospital_id").orderBy(F.desc("similarity"), F.desc("shared_users"), "companion_id")
    ranked = pairs.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("hospital_id", "rank", "companion_id", "shared_users", "similarity")
