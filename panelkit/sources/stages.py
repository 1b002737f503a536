"""Persisted intermediate results that let an interrupted job resume."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from panelkit.errors import InputError
from panelkit.sources import files
from panelkit.sources.inputs import (
    Inputs,
    as_inputs,
    conform_to_schema,
    is_path,
    locate_input,
    read_table,
)
from panelkit.sources.outputs import SUCCESS_MARKER
from panelkit.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    inputs: Inputs | str,
    path: str,
    build: Callable[[], DataFrame],
    *,
    made_from: Sequence[str],
    settings: Mapping[str, object],
) -> DataFrame:
    """Commit ``build()`` as a new version of the stage at ``path`` unless it is up to date, then read the latest.

    The stage is up to date if neither its ``settings`` nor the files of the ``made_from`` inputs have changed.
    """
    stage = VersionedFolder(spark, path)
    fingerprint = _fingerprint(spark, as_inputs(inputs), made_from, settings)
    if stage.exists() and stage.versions[-1].endswith(fingerprint):
        log.info("reusing the finished stage %s", stage.versions[-1])
    else:
        stage.commit(build(), fingerprint)
    return spark.read.parquet(stage.versions[-1])


def read_stage(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` (name to type) from a stage's latest version, or from an export or single file at ``path``.

    Raises ``InputError`` if the stage is missing, uncommitted or lacks a required column. ``optional`` columns are
    included when present.
    """
    stage = VersionedFolder(spark, path)
    if stage.exists():
        path = stage.versions[-1]
    elif not is_export(spark, path):
        raise InputError(f"there is no finished stage at {path}")
    df = read_table(spark, path)
    present_optional = {
        name: data_type
        for name, data_type in (optional or {}).items()
        if name in df.columns
    }
    return conform_to_schema(df, {**columns, **present_optional}, "stage")


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a completed export rather than a versioned directory."""
    return files.is_file(spark, path) or files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def _fingerprint(
    spark: SparkSession,
    inputs: Inputs,
    names: Sequence[str],
    settings: Mapping[str, object],
) -> str:
    """Hash the settings and each input file's path, size and modification time, without reading file contents.

    Changes to a DataFrame or catalog table can't be detected, so those inputs always produce a new fingerprint.
    """
    locations = [locate_input(spark, inputs, name) for name in names]
    if not all(map(is_path, locations)):
        return uuid.uuid4().hex
    files_df = spark.read.load(locations, format="binaryFile", recursiveFileLookup=True)
    digest = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    column_overrides = [
        (inputs.year_columns.get(name), inputs.count_columns.get(name))
        for name in names
    ]
    payload = json.dumps(
        [digest, inputs.date_formats, column_overrides, inputs.spellings, settings]
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:24]
