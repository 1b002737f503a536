"""CSV releases that are staged, validated and then published atomically (write-audit-publish).

A release is a numbered directory of CSV files. It is committed once its manifest appears in that directory, and the
highest-numbered release is *current*. Readers therefore see either the previous release or the new one in full,
wherever a run fails, even on object stores. Nothing is overwritten or deleted. Concurrent writers to the same
releases directory are not supported.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelkit.errors import InputError, OutputError
from panelkit.functions.csv_text import null_if_missing
from panelkit.session import run_in_parallel
from panelkit.sources import files
from panelkit.sources.csv_tables import read_export
from panelkit.sources.outputs import write_csv
from panelkit.workspace import materialize

MANIFEST = "_manifest.json"

_DIGITS = 10
_NUMBER_GLOB = "[0-9]" * _DIGITS


class Release(NamedTuple):
    """A published directory and its manifest: row count (``rows``), ``checksum``, ``schema`` and job metadata."""

    folder: str
    manifest: dict

    @property
    def number(self) -> int:
        """The release's sequence number, starting at 1."""
        return int(self.folder[-_DIGITS:])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the release with its original schema."""
        return read_export(
            spark,
            self.folder,
            StructType.fromJson(self.manifest["schema"]),
            verbatim=True,
        )

    def read_verified(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but verify the row count and checksum against the manifest.

        Raises ``InputError`` on a mismatch, which means a file was removed, added or modified after publication.
        """
        df = self.read(spark)
        actual = _contents(df).first().asDict()
        if actual != (expected := {name: self.manifest[name] for name in actual}):
            raise InputError(
                f"{self.folder} has been altered: it holds {actual}, and was published with {expected}"
            )
        return df


def find_release(
    spark: SparkSession, path: str, number: int | None = None
) -> Release | None:
    """Return release ``number`` at ``path`` (the latest by default), or None if it doesn't exist."""
    pattern = _NUMBER_GLOB if number is None else f"{number:0{_DIGITS}d}"
    manifests = files.matches(spark, f"{path}/{pattern}/{MANIFEST}")
    if not manifests:
        return None
    return Release(
        manifests[-1].rpartition("/")[0],
        json.loads(files.read_text_file(spark, manifests[-1])),
    )


def current_release(spark: SparkSession, path: str) -> Release:
    """Return the latest release at ``path``. Raises ``InputError`` if none has been published."""
    if (release := find_release(spark, path)) is None:
        raise InputError(f"nothing has been released at {path}")
    return release


def numbered_release(spark: SparkSession, path: str, number: int) -> Release:
    """Return release ``number`` at ``path``. Raises ``InputError`` if it is missing or uncommitted."""
    if (release := find_release(spark, path, number)) is None:
        raise InputError(f"there is no release {number} at {path}")
    return release


def restore_release(spark: SparkSession, path: str, number: int) -> Release:
    """Roll back to an earlier release by republishing it under a new number, preserving row order."""
    release = numbered_release(spark, path, number)
    sort_key = struct(input_file_name(), monotonically_increasing_id())
    df = materialize(
        release.read_verified(spark).select(
            struct("*").alias("row"), sort_key.alias("place")
        )
    )
    return publish_release(
        df.orderBy("place").select("row.*"), path, restored_from=number
    )


def publish_release(rows: DataFrame, path: str, **metadata) -> Release:
    """Publish materialized ``rows``, in order, as the current release at ``path``, in UTF-8 with a byte order mark.

    The staged files are read back first. If they don't match ``rows``, ``OutputError`` is raised and they stay
    unpublished.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/_drafts/{uuid.uuid4().hex}"
    write_csv(rows, staging_path, bom=True)
    dfs = rows, read_export(spark, staging_path, rows.schema)
    expected, actual = run_in_parallel(spark, [_contents(df).first for df in dfs])
    if actual != expected:
        raise OutputError(
            f"the files in {staging_path} read back as {actual}, not as {expected}"
        )

    existing_paths = files.matches(spark, f"{path}/{_NUMBER_GLOB}")
    release_path = f"{path}/{1 + int(existing_paths[-1][-_DIGITS:]) if existing_paths else 1:0{_DIGITS}d}"
    manifest = {
        **expected.asDict(),
        "schema": rows.schema.toNullable().jsonValue(),
        **metadata,
    }
    files.write_text_file(
        spark, f"{staging_path}.json", json.dumps(manifest, ensure_ascii=False) + "\n"
    )
    files.move(spark, staging_path, release_path)
    files.move(spark, f"{staging_path}.json", f"{release_path}/{MANIFEST}")
    return Release(release_path, manifest)


def _contents(df: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum over the values as a CSV reader would see them."""
    fields = (
        null_if_missing(col(name).cast("string")).alias(name) for name in df.columns
    )
    checksum = F.sum(xxhash64(to_json(struct(*fields))).cast("decimal(38,0)"))
    return df.agg(count("*").alias("rows"), checksum.cast("string").alias("checksum"))
