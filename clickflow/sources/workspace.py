"""Where jobs keep their outputs and state when the caller gives no path.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only a local session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up only for local sessions
    where none is configured."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the work root for files that are needed only within
    this. It is removed at the end."""
    path = fresh_dir(spark, name)
    try:
        yield path
    finally:
        p, fs = hadoop_path(spark, path)
        fs.delete(p, True)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table under the work root, with the given options, and read it back.

    This cuts the lineage, so later jobs neither repeat the work nor depend on
    the executors that did it. The copy has no partitioning of its own: a join
    with it shuffles both sides, which lets adaptive execution split hot keys.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run(root: str) -> str:
    """A new folder below ``root`` for the tables of one run. Those of earlier
    runs stay, and readers see none of it before ``publish_run``."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def publish_run(spark: SparkSession, run: str) -> None:
    """Make the finished run in this folder the current one."""
    root, name = run.rsplit("/", 1)
    record_state(spark, f"{root}/current", name)


def published_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the current run below ``root``, or None."""
    name = current_state(spark, f"{root.rstrip('/')}/current")
    return name and f"{root.rstrip('/')}/{name}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def subfolder_sizes(spark: SparkSession, root: str) -> dict[str, int]:
    """Path and bytes of each folder directly below ``root``."""
    p, fs = hadoop_path(spark, root)
    found = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return {f.toString(): fs.getContentSummary(f).getLength() for f in found}


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def record_state(spark: SparkSession, folder: str, text: str) -> None:
    """Record a small piece of job state (a cursor, the current version).

    Each record is a new file named by a sequence number, written under a
    temporary name and renamed into place, so a crash never leaves a
    half-written record and nothing earlier is removed. The newest complete
    record is the current state.
    """
    names = [n for n in _list_names(spark, folder) if n.isdigit()]
    seq = max((int(n) for n in names), default=0) + 1
    jvm = spark.sparkContext._jvm
    _, fs = hadoop_path(spark, folder)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{seq:010d}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{seq:010d}")):
        raise RuntimeError(f"could not record state in {folder}")


def current_state(spark: SparkSession, folder: str) -> str | None:
    """The newest record written by ``record_state``, or None."""
    names = sorted((n for n in _list_names(spark, folder) if n.isdigit()), key=int)
    if not names:
        return None
    p, fs = hadoop_path(spark, f"{folder}/{names[-1]}")
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
