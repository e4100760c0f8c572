"""Idempotent merges for ``foreachBatch`` sinks.

Without a table format that supports MERGE, an upsert from a stream is done
by writing the merged state of each micro-batch to a new folder, marking that
folder complete and pointing the catalog table at it. The folder's name carries
the batch id, so a batch that Spark replays after a restart is recognised and
skipped, and a batch that stopped half-way leaves only an unmarked folder.

State folders live under the stream's checkpoint folder and are found there, so
a new process with a new catalog goes on from the same state.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rfmkit.sources.files import children, exists, touch

#: A commit's folder is numbered one above its batch, so that an empty first state has number 0.
_COMMIT = re.compile(r"commit-(\d+)-[0-9a-f]+")
_COMPLETE = "_COMPLETE"


class CommittedState:
    """Versioned state of one streaming upsert.

    ``parts`` maps part names to schemas; ``main`` is the part the catalog
    table ``table`` shows. Every commit writes all parts.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, parts: dict[str, StructType], main: str):
        self.spark = spark
        self.table = table
        self.root = root.rstrip("/")
        self.parts = parts
        self.main = main

    def _current(self) -> str | None:
        """Folder of the last complete commit."""
        for name in sorted(filter(_COMMIT.fullmatch, children(self.spark, self.root)), reverse=True):
            if exists(self.spark, f"{self.root}/{name}/{_COMPLETE}"):
                return f"{self.root}/{name}"
        return None

    def last_batch(self) -> int:
        """Id of the last committed batch, -1 when nothing is committed yet."""
        current = self._current()
        return int(_COMMIT.search(current.rsplit("/", 1)[1]).group(1)) - 1 if current else -1

    def read(self, part: str) -> DataFrame:
        schema = self.parts[part]
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{current}/{part}")

    def commit(self, batch_id: int, frames: dict[str, DataFrame]) -> None:
        folder = f"{self.root}/commit-{batch_id + 1:012d}-{uuid.uuid4().hex}"
        for part in self.parts:
            frames[part].select([f.name for f in self.parts[part].fields]).write.mode("errorifexists").parquet(
                f"{folder}/{part}"
            )
        touch(self.spark, f"{folder}/{_COMPLETE}")
        self.publish()

    def publish(self) -> DataFrame:
        """Point the catalog table at the last commit (an empty one, if there is none) and return it."""
        if self._current() is None:
            self.commit(-1, {name: self.spark.createDataFrame([], schema) for name, schema in self.parts.items()})
        target = f"{self._current()}/{self.main}"
        if self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{target}'")
            self.spark.catalog.refreshTable(self.table)
        else:
            self.spark.catalog.createTable(self.table, path=target, source="parquet")
        return self.spark.table(self.table)
