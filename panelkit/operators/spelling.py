"""Fuzzy-match names within a Levenshtein distance of two, with exact results and no pairwise comparison.

1. *Blocking.* Split each name into segments; two edits can affect at most two of them. Removing any two gives a
   *context* that serves as the blocking key, and a short *residue* that contains the edits. Contexts that occur
   on only one side are dropped.
2. *Matching.* Apply every combination of up to two edits to each query residue, with a wildcard for each new
   character, and mask up to two characters of each candidate residue with the wildcard. Equal patterns establish
   the distance, so only the best candidate per pattern is needed, regardless of how many names are similar.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    lower,
    overlay,
    sequence,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from panelkit.operators.hot_keys import spread
from panelkit.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Names are compared in lowercase, so uppercase letters are safe as sentinels. _JOINT separates the two segments
# of a residue so that characters can't move from one to the other.
_WILDCARD = "X"
_JOINT = "J"

# Edit operations as (text to insert, number of characters to delete).
_INSERT = (_WILDCARD, 0)
_DELETE = ("", 1)
_REPLACE = (_WILDCARD, 1)


def find_nearest_names(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest ``candidate`` and its ``distance`` for each query ``name`` with a match within two edits.

    An edit inserts, deletes or replaces one code point; matching is case-insensitive. Ties are broken by
    highest ``weight``, then by candidate sort order.
    """
    queries = queries.select("name", lower("name").alias("text")).withColumn(
        "size", length("text")
    )
    query_splits = _split_segments(queries.withColumn("shift", lit(0)), "name")
    candidate_splits = _split_segments(
        _expand_alignments(candidates, queries.select("size").distinct()), "standing"
    )
    shared_contexts = materialize(
        query_splits.select("context").intersect(
            candidate_splits.select("context").distinct()
        )
    )
    best_candidates = (
        _generate_edit_patterns(
            candidate_splits.join(shared_contexts, "context", "left_semi"), [_REPLACE]
        )
        .groupBy("pattern", "context")
        .agg(F.min("standing").alias("standing"))
    )
    return (
        _generate_edit_patterns(
            query_splits.join(shared_contexts, "context", "left_semi"),
            [_INSERT, _DELETE, _REPLACE],
        )
        .join(best_candidates.hint("merge"), ["pattern", "context"])
        .groupBy("name")
        .agg(F.min(struct("edits", "standing")).alias("nearest"))
        .select(
            "name", "nearest.standing.candidate", col("nearest.edits").alias("distance")
        )
    )


def _expand_alignments(candidates: DataFrame, query_lengths: DataFrame) -> DataFrame:
    """Expand each candidate to one row per query length (``size``) and ``shift`` reachable within the edit limit."""
    offsets = explode(sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE)))
    sort_key = struct((-col("weight")).alias("rarity"), "candidate")
    return (
        candidates.select(
            sort_key.alias("standing"),
            lower("candidate").alias("text"),
            offsets.alias("growth"),
        )
        .withColumn("size", length("text") - col("growth"))
        .join(materialize(query_lengths), "size", "left_semi")
        .withColumn("shift", offsets)
        .filter(
            F.abs("shift") + F.abs(col("growth") - col("shift")) <= MAX_EDIT_DISTANCE
        )
    )


def _split_segments(df: DataFrame, id_column: str) -> DataFrame:
    """Segment each string as if its length were ``size``, and emit a ``context`` and ``residue`` per segment pair.

    The first removed segment is extended by ``shift``, and the second absorbs the remaining length difference.
    Using about sqrt(length) segments limits the growth of both contexts and residues for long names.
    """
    text = col("text")
    size = col("size")
    shift = col("shift")
    n_segments = col("pieces")
    first = col("first")
    second = col("second")

    def segment_start(index: Column) -> Column:
        return floor(index * size / n_segments).cast("int")

    length_diff = length(text) - size
    boundaries = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + length_diff,
    ]
    spans = list(pairwise([*boundaries, length(text)]))
    prefix, first_segment, middle, second_segment, suffix = (
        substr(text, begin + 1, end - begin) for begin, end in spans
    )
    return (
        spread(df, id_column)
        .withColumn("pieces", floor(sqrt(size)) + 2)
        .withColumn("first", explode(sequence(lit(0), n_segments - 2)))
        .withColumn("second", explode(sequence(first + 1, n_segments - 1)))
        .filter(least(*(end - begin for begin, end in spans)) >= 0)
        .select(
            id_column,
            xxhash64(size, first, second, prefix, middle, suffix).alias("context"),
            concat(first_segment, lit(_JOINT), second_segment).alias("residue"),
        )
    )


def _generate_edit_patterns(
    splits: DataFrame, operations: Sequence[tuple[str, int]]
) -> DataFrame:
    """Generate each hashed ``pattern`` within two edit ``operations`` of a residue, with its number of ``edits``."""
    pattern, edits = col("pattern"), col("edits")

    def make_variant(text: Column, edit_count: Column, position: Column) -> Column:
        return struct(
            text.alias("pattern"), edit_count.alias("edits"), position.alias("place")
        )

    def apply_edit(replacement: str, n_deleted: int) -> Column:
        """Return the variants with one more edit, at or after the position of the previous edit."""
        last_position = length(pattern) + 1 - n_deleted
        positions = when(
            col("place") <= last_position, sequence(col("place"), last_position)
        ).otherwise(array())
        return transform(
            positions,
            lambda pos: make_variant(
                overlay(pattern, lit(replacement), pos, n_deleted), edits + 1, pos
            ),
        )

    key_columns = [name for name in splits.columns if name != "residue"]
    initial_columns = {"pattern": col("residue"), "edits": lit(0), "place": lit(1)}
    patterns = spread(splits, *key_columns).withColumns(initial_columns)
    unchanged = array(make_variant(pattern, edits, lit(None)))
    for _ in range(MAX_EDIT_DISTANCE):
        patterns = patterns.select(
            *key_columns,
            inline(concat(unchanged, *(apply_edit(*op) for op in operations)))
        )
        patterns = patterns.filter(pattern.contains(_JOINT))
    return patterns.select(
        *key_columns, xxhash64("context", pattern).alias("pattern"), edits
    )
