"""Helpers for injecting job failures and splitting input into batches."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import assert_true, rand

from panelkit.sources.versioned import VersionedFolder
from tests.made_up_tables import make_edge_case_tables


def with_failing_tasks(df):
    """Add a filter that makes tasks fail when ``df`` is evaluated."""
    return df.filter(assert_true(rand() < 0, "stopped").isNull())


@contextmanager
def stop_while_writing(kind: str):
    """Inject a write failure into every table commit of the given ``kind`` and assert that the job fails."""
    original_commit = VersionedFolder.commit

    def failing_commit(table, df, commit_kind, **options):
        original_commit(
            table,
            with_failing_tasks(df) if commit_kind == kind else df,
            commit_kind,
            **options
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(VersionedFolder, "commit", failing_commit)
        yield


def list_data_files(folder) -> set:
    return set(folder.rglob("part-*"))


def shuffled_thirds(table_name: str) -> list[list[tuple]]:
    rows = make_edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    return [rows[start::3] for start in range(3)]
