"""Writing tables per landing folder and reading them back losslessly.

Tables are stored as JSON lines partitioned by ``partition_0``. Writing a
batch replaces only that batch's partitions, so reruns are idempotent and other
batches stay untouched. Timestamps are
written with microseconds so a read-back equals what was written. The lines are
compressed, since most of their length is repeated names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.workspace import fresh_dir, passing_dir, path_exists, subfolder_sizes

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
COMPRESSED = {**JSON_OPTIONS, "compression": "gzip"}


#: So many folders a task writes side by side; with more it sorts its rows.
FOLDERS_AT_ONCE = 100
#: Bytes of columnar files whose rows go into one file of a folder.
FILE_BYTES = 16 << 20
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this, tasks write to the folders of a partitioned table as rows come.
    Else they sort their rows by folder first, and wide rows spill to disk."""
    before = spark.conf.get(_WRITERS, "0")
    spark.conf.set(_WRITERS, str(FOLDERS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def _lay_out(rows: DataFrame, folder: str, path: str) -> None:
    """Store the rows as small columnar files, apart by the ``folder`` column."""
    with side_by_side(rows.sparkSession):  # small row groups, as many files are open at once
        rows.write.partitionBy(folder).options(**{"parquet.block.size": 8 << 20, "compression": "zstd"}).parquet(path)


def split_by_folder(rows: DataFrame, folders: Sequence[str]) -> dict[str, DataFrame]:
    """The rows of each of these landing folders. They are laid out by folder once,
    so a job that takes in folder after folder never reads the others' rows."""
    if not folders:
        return {}
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "by-folder")
    number = F.array_position(F.lit(list(folders)), F.col(BATCH_COLUMN))
    _lay_out(rows.withColumn("folder_number", number).where("folder_number > 0"), "folder_number", path)
    return {f: spark.read.schema(rows.schema).parquet(f"{path}/folder_number={i}") for i, f in enumerate(folders, 1)}


def _brought_together(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """The rows in parts of up to ``FOLDERS_AT_ONCE`` folders, where each task holds
    rows of one folder only. They are laid out below ``path`` in between: compressed
    columns take a fraction of the bytes that wide rows take in a shuffle."""
    spark = rows.sparkSession
    _lay_out(rows.withColumn("to_folder", F.col(BATCH_COLUMN)), "to_folder", path)
    # Two tasks at least: a union of parts with a single task each is a single task.
    parts = [
        spark.read.schema(rows.schema).parquet(p).coalesce(max(2, -(-size // FILE_BYTES)))
        for p, size in sorted(subfolder_sizes(spark, path).items())
    ]
    for i in range(0, len(parts), FOLDERS_AT_ONCE):
        # This keeps all tasks. Without it, what is built from the rows would be
        # planned and compiled for each folder.
        yield reduce(DataFrame.union, parts[i : i + FOLDERS_AT_ONCE]).coalesce(1_000_000)
    if not parts:
        yield spark.createDataFrame([], rows.schema)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def folder_path(root: str, table: str, batch: str) -> str:
    return f"{table_path(root, table)}/{BATCH_COLUMN}={batch}"


def write_batch(
    df: DataFrame,
    root: str,
    table: str,
    fmt: str = "json",
    batch: str | None = None,
    plain: bool = False,
    build: Callable[[DataFrame], DataFrame] | None = None,
    scattered: bool = True,
) -> None:
    """Write ``df`` partitioned by folder, replacing only the folders it holds.

    With ``batch``, all rows belong to that folder and go straight into it; what
    it held before is replaced even if there are no rows now. Without, rows are
    first brought together by folder, so that a folder gets a few files of a
    good size rather than one from every task. That isn't needed for rows that
    are not ``scattered``, but read from files that hold one folder each.
    JSON lines are compressed unless they are to be ``plain``.

    With ``build``, what it makes of ``df`` row by row is written. This is for wide
    rows: those that they are built from are brought together as compressed
    files, which are much smaller than a shuffle of either.
    """
    options = {} if fmt != "json" else JSON_OPTIONS if plain else COMPRESSED
    if batch is not None:
        df = build(df) if build else df
        df.drop(BATCH_COLUMN).write.options(**options).format(fmt).mode("overwrite").save(folder_path(root, table, batch))
        return
    with passing_dir(df.sparkSession, "together") as path, side_by_side(df.sparkSession):
        if build:
            parts = map(build, _brought_together(df, path))
        else:
            parts = [df.hint("rebalance", BATCH_COLUMN) if scattered else df]
        for part in parts:
            w = part.write.options(**options, partitionOverwriteMode="dynamic").partitionBy(BATCH_COLUMN)
            w.format(fmt).mode("overwrite").save(table_path(root, table))


def stored_schema(df_or_schema: DataFrame | T.StructType) -> T.StructType:
    """The schema a stored table reads back with: the frame's columns, with
    the folder column last and typed as text."""
    schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    fields = [f for f in schema.fields if f.name != BATCH_COLUMN]
    return T.StructType([*fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])


def read_back(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType | None = None,
    batches: list[str] | None = None,
    fmt: str = "json",
) -> DataFrame:
    """Read a stored table with its known schema (inferred only when none is
    given). With ``batches`` only these folders are listed and read; those that
    aren't there have no rows."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    if schema is not None:
        reader = reader.schema(stored_schema(schema))
    if batches is None:
        return reader.load(table_path(root, table))
    paths = [p for b in batches if path_exists(spark, p := folder_path(root, table, b))]
    if not paths and schema is not None:
        return spark.createDataFrame([], stored_schema(schema))
    return reader.option("basePath", table_path(root, table)).load(paths)
