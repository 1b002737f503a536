"""Append-only Parquet tables stored as numbered versions.

A version is a subdirectory that is committed once Spark writes its ``_SUCCESS`` marker. A failed write therefore leaves
the table unchanged, and nothing is ever overwritten or deleted. Concurrent writers to the same table are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.types import StructType

from panelkit.errors import InputError
from panelkit.operators.reshape import union_all
from panelkit.session import temporary_settings
from panelkit.sources import files
from panelkit.sources.outputs import SUCCESS_MARKER, create_writer

_LOAD_SETTINGS = {
    # One open writer per output partition lets a task skip sorting. Spark falls back to a sort once this many are open.
    "spark.sql.maxConcurrentOutputFileWriters": 3,
    # Parsing and cleaning records generates large methods, and the JVM won't JIT-compile any above this size.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}


class VersionedFolder:
    """A directory of versions named ``<number>-<kind>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        markers = files.matches(spark, f"{path}/[0-9]*-*/{SUCCESS_MARKER}")
        self.versions = [
            marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers
        ]
        all_version_names = (
            version.rpartition("/")[2]
            for version in files.matches(spark, f"{path}/[0-9]*-*")
        )
        self._last_number = max(
            (int(name.partition("-")[0]) for name in all_version_names), default=0
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions)

    def commit(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the next version."""
        self._last_number += 1
        version_path = f"{self.path}/{self._last_number:010d}-{kind}"
        create_writer(df).parquet(version_path, partitionBy=list(partition_by))
        self.versions.append(version_path)


class LoadedTable(VersionedFolder):
    """Records ingested from files, plus a ledger of those files. Each load appends to both atomically."""

    def load(self, df: DataFrame) -> None:
        """Commit a load. Rows with a non-null ``verdict`` go to the ``ledger`` partition, the rest to ``records``."""
        partition = when(col("verdict").isNull(), "records").otherwise("ledger")
        with temporary_settings(df.sparkSession, _LOAD_SETTINGS):
            self.commit(df.withColumn("part", partition), "load", partition_by=["part"])

    def read(self, partition: str, schema: StructType) -> DataFrame:
        """Read the ``records`` or ``ledger`` partition of all committed loads."""
        committed_partitions = {
            f"{version.rpartition('/')[2]}/part={partition}"
            for version in self.versions
        }
        partition_paths = files.matches(
            self.spark, f"{self.path}/[0-9]*-*/part={partition}"
        )
        committed_paths = (
            path
            for path in partition_paths
            if "/".join(path.split("/")[-2:]) in committed_partitions
        )
        return self.spark.read.schema(schema).parquet(*committed_paths)


class KeyedTable(VersionedFolder):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads apply subsequent deltas to the latest full snapshot. After ``compact_after`` upserts, the deltas are
    compacted into one version; the whole table is rewritten only once they reach half the snapshot's size.
    Versions before the latest snapshot are never read again and may be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys. Keys must be unique and non-null."""
        self.commit(df, "changes" if self.exists() else "full")
        snapshot, *deltas = self._current_versions()
        if len(deltas) < self.compact_after:
            return
        if 2 * sum(
            files.total_bytes(self.spark, delta) for delta in deltas
        ) >= files.total_bytes(self.spark, snapshot):
            self.commit(self.read(), "full")
        else:
            self.commit(
                self._latest([self.spark.read.parquet(delta) for delta in deltas]),
                "merged",
            )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later upserts don't affect the returned DataFrame."""
        if not self.exists():
            raise InputError(f"there is no table at {self.path}")
        snapshot, *deltas = self._current_versions()
        snapshot_df = self.spark.read.parquet(snapshot)
        if not deltas:
            return snapshot_df
        delta_df = self._latest(
            [
                self.spark.read.schema(snapshot_df.schema).parquet(delta)
                for delta in deltas
            ]
        )
        return delta_df.unionByName(snapshot_df.join(delta_df, self.keys, "left_anti"))

    def _current_versions(self) -> list[str]:
        """Return the paths of the latest full snapshot and the later deltas not superseded by a compaction."""
        last_idx = {
            version.rpartition("-")[2]: index
            for index, version in enumerate(self.versions)
        }
        return [
            self.versions[last_idx["full"]],
            *self.versions[max(last_idx["full"] + 1, last_idx.get("merged", 0)) :],
        ]

    def _latest(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        versioned_df = union_all(
            df.withColumn("_version", lit(index)) for index, df in enumerate(delta_dfs)
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            versioned_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_version", "_age")
        )
