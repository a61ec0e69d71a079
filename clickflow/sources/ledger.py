"""Which landing folders a job has taken in, and where their results are.

Every folder's results go to a new place and count once the folder is recorded.
A run that stopped half-way leaves nothing that readers see, and the next one
goes on with the first folder that isn't recorded.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from clickflow.sources.workspace import current_state, path_exists, record_state


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        #: The folders taken in so far, in order, each with the id of its run.
        self.runs: dict[str, str] = json.loads(current_state(spark, f"{self.root}/runs") or "{}")

    def path(self, table: str, run: str) -> str:
        """Where a run's part of a table belongs."""
        return f"{self.root}/{table}/taken={run}"

    def record(self, batch: str, run: str) -> None:
        self.runs[batch] = run
        record_state(self.spark, f"{self.root}/runs", json.dumps(self.runs))

    def read(self, table: str, schema: str) -> DataFrame:
        """The parts of all recorded runs together; a run may have none."""
        paths = [p for run in self.runs.values() if path_exists(self.spark, p := self.path(table, run))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths).drop("taken")
