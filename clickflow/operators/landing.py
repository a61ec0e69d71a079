"""Landing-area inventory and the readiness gate of daily runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_data_file(path: Column | str = "path", length: Column | str = "length") -> Column:
    """A data file has bytes and a name (after the last '/') starting with
    neither '_' (markers such as _SUCCESS) nor '.' (hidden staging files)."""
    path = F.col(path) if isinstance(path, str) else path
    length = F.col(length) if isinstance(length, str) else length
    name = F.regexp_extract(path, r"[^/]*$", 0)
    return (length > 0) & ~name.startswith("_") & ~name.startswith(".")


def inventory_columns() -> list[Column]:
    """Aggregates of a listing: data-file count and their total KB
    (bytes / 1024, two places, ties to even), zeros when there are none."""
    data = is_data_file()
    total = F.coalesce(F.sum(F.when(data, F.col("length"))), F.lit(0)).cast("double")
    return [F.count_if(data).alias("file_count"), F.bround(total / F.lit(1024.0), 2).alias("total_kb")]


def landing_inventory(files: DataFrame) -> DataFrame:
    """File count and total KB of the data files in each listed folder;
    folders holding only markers or empty files report zeros."""
    return files.groupBy("batch").agg(*inventory_columns())


def batch_readiness(inventory: DataFrame, expected: DataFrame) -> DataFrame:
    """Every expected folder with its file count, size and ``ready`` flag.

    ``expected`` has ``batch`` and ``batch_start``; absent folders get zeros
    and are not ready, so an empty or missing folder is never processed.
    """
    j = expected.join(inventory, "batch", "left")
    fc = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    return j.select(
        "batch",
        "batch_start",
        fc.alias("file_count"),
        F.coalesce(F.col("total_kb"), F.lit(0.0)).alias("total_kb"),
        (fc > 0).alias("ready"),
    )
