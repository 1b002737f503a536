"""Order the turns of conversations, including conversations too long for a single task."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from panelkit.llm.batches import map_partitions
from panelkit.llm.frames import materialize_ids, text_or_empty
from panelkit.operators.hot_keys import with_row_number
from panelkit.workspace import materialize

# Maximum number of turns of one conversation held by a task. This affects query plans, never results.
SECTION_TURNS = 1024


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, replacing a null role or text with an empty string."""
    return turns.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )


def split_by_length(
    turns: DataFrame, order: Sequence[str], max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations of at most ``max_turns`` turns and longer ones (None if there are none).

    The latter get ``place``, a 1-based row number in ascending ``order`` with nulls first, computed across many tasks.
    """
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids, n_long = materialize_ids(
        turn_counts.filter(col("count") > max_turns).select("long_id")
    )
    if not n_long:
        return turns, None
    is_long = expr("conv_id <=> long_id")
    # The struct makes the id null-safe. The materialized row id lets even duplicate rows be spread across tasks.
    temp_cols = {
        "conversation": struct("conv_id"),
        "row_id": monotonically_increasing_id(),
    }
    long_turns = materialize(
        turns.join(long_ids, is_long, "left_semi").withColumns(temp_cols)
    )
    numbered = with_row_number(
        long_turns, ["conversation"], [*order, "row_id"], "place"
    )
    return turns.join(long_ids, is_long, "left_anti"), numbered.drop(*temp_cols)


def sha256_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    text: Column,
    separator: str,
) -> DataFrame:
    """Compute the ``sha256`` of each group's ``text`` values, sorted by ``order`` and joined with ``separator``.

    Partial digests can't be merged, so each group's values are streamed sequentially through a single task.
    """

    def compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:-1]):
            digest, prefix = hashlib.sha256(), ""
            for row in group:
                digest.update((prefix + row[-1]).encode())
                prefix = separator
            yield *key, digest.hexdigest()

    ordered = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .select(*keys, text.alias("piece"))
    )
    return map_partitions(ordered, compute_digests, keys, "sha256 string")
