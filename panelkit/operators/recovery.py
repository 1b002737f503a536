"""Recover the missing entries of a cube from its subtotals.

A *return* is one district's or state's submission for one source and year. Its *entries* are the Cartesian product of
its labels, and along each dimension the total should equal the sum of the other entries. An equation with exactly one
missing entry (a *gap*) determines that value, which may in turn make another equation solvable.

Equations never span returns, so the rows are shuffled once by return and all solver rounds run within each partition.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.types import StructType

from panelkit.functions.exact import AMOUNT_SCALE, is_wide, to_amount
from panelkit.operators.cleaning import repartition_cell_rows, filter_by_sex
from panelkit.vocabulary import BOTH, CELL_KEY, KNOWN_SEXES, OVERALL, SEXES

# Pickle this module by value so the executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_KEY = ("source", *CELL_KEY)
RETURN_KEY = ("source", "state", "district", "year")

# Each dimension's total label. If two dimensions solve a gap in the same round, the first listed takes precedence.
TOTAL_LABELS = {"sex": BOTH, "ethnicity": OVERALL, "age": OVERALL}

_MILLION = 1_000_000
_SCALE_FACTOR = 10**AMOUNT_SCALE


class _Equations(NamedTuple):
    """One dimension's equations: per entry, the index of its ``total`` and whether its equation has other entries."""

    total: np.ndarray
    has_others: np.ndarray


def build_cube_entries(source_rows: DataFrame) -> DataFrame:
    """Aggregate source rows into entries, clustered by return. ``value`` is set if the non-negative values agree."""
    valid_value = when(col("value") >= 0, col("value"))
    unique_value = when(
        F.min(valid_value) == F.max(valid_value), F.min(valid_value)
    ).alias("value")
    cells = (
        repartition_cell_rows(filter_by_sex(source_rows, KNOWN_SEXES))
        .groupBy(*ENTRY_KEY)
        .agg(unique_value)
    )
    # Sorting by one hash is much faster than by four key columns. Hash collisions are resolved later.
    return cells.withColumn("return_hash", xxhash64(*RETURN_KEY)).sortWithinPartitions(
        "return_hash"
    )


def solve_gaps(entries: DataFrame) -> DataFrame:
    """Expand each return from :func:`build_cube_entries` to all its entries and solve for missing ``amount`` values.

    Solved gaps also get a ``round_no`` and a ``solved_by`` dimension; unsolved gaps stay null. Negative solutions are
    discarded. Each task holds one batch of complete returns in memory at a time.
    """
    value = col("value")
    solution_schema = StructType.fromDDL(
        "amount double, round_no int, solved_by string"
    )
    schema = StructType(
        [*entries.select(*ENTRY_KEY).schema, *solution_schema]
    ).toNullable()
    solver_input = entries.withColumn("wide", when(is_wide(value), to_amount(value)))
    return solver_input.mapInArrow(
        lambda batches: map(_repair_batch, _rebatch_by_return(batches)), schema
    )


def _rebatch_by_return(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        hashes = batch["return_hash"].to_numpy()
        if last_group_start := int(np.searchsorted(hashes, hashes[-1])):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _repair_batch(cells: pa.RecordBatch) -> pa.RecordBatch:
    labels, cell_indices, equations = _build_equations(cells)
    amounts = np.full(len(labels["sex"]), np.nan)
    amounts[cell_indices] = np.abs(cells["value"].to_numpy(zero_copy_only=False))
    wide_indices = cell_indices[cells["wide"].is_valid().to_numpy(zero_copy_only=False)]
    ratios = (
        amount.as_integer_ratio() for amount in cells["wide"].drop_null().to_pylist()
    )
    wide_amounts = np.array(
        [numerator * _SCALE_FACTOR // denominator for numerator, denominator in ratios],
        object,
    )
    rounds, dimensions = _solve(amounts, wide_indices, wide_amounts, equations)
    solution = {
        "amount": pa.array(amounts, mask=np.isnan(amounts)),
        "round_no": pa.array(rounds, mask=rounds == 0),
        "solved_by": pa.array(list(TOTAL_LABELS), cells["sex"].type).take(
            pa.array(dimensions, mask=rounds == 0)
        ),
    }
    return pa.record_batch({name: labels[name] for name in ENTRY_KEY} | solution)


def _build_equations(
    cells: pa.RecordBatch,
) -> tuple[dict[str, pa.Array], np.ndarray, list[_Equations]]:
    """Build the labels of all entries in the batch's returns, each cell's entry index, and the subtotal equations."""
    cell_return_ids = np.zeros(len(cells), np.int64)
    for name in RETURN_KEY:
        codes = cells[name].dictionary_encode().indices.to_numpy()
        _, first_cells, cell_return_ids = np.unique(
            cell_return_ids * len(cells) + codes, return_index=True, return_inverse=True
        )
    return_ids, axes = np.arange(len(first_cells)), {}
    for name, total_label in TOTAL_LABELS.items():
        # Encode the total first so that it has index 0 in every return.
        required_labels = pa.array(
            [total_label, *(SEXES if name == "sex" else ())], cells[name].type
        )
        encoded = pa.concat_arrays([required_labels, cells[name]]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_codes = len(encoded.dictionary)
        pair_keys = np.append(
            cell_return_ids * n_codes + codes[len(required_labels) :],
            return_ids[:, None] * n_codes + codes[: len(required_labels)],
        )
        pairs, pair_indices = np.unique(pair_keys, return_inverse=True)
        axes[name] = (
            encoded.dictionary.take(pairs % n_codes),
            np.bincount(pairs // n_codes),
            pair_indices[: len(cells)],
        )

    strides = np.prod([sizes for _, sizes, _ in axes.values()], axis=0)
    offsets = np.cumsum(strides) - strides
    entry_return_ids = np.repeat(return_ids, strides)
    entry_indices = np.arange(len(entry_return_ids))
    labels = {
        name: cells[name].take(first_cells[entry_return_ids]) for name in RETURN_KEY
    }
    cell_indices = offsets[cell_return_ids]
    equations = []
    for name, (members, sizes, member_indices) in axes.items():
        strides = strides // sizes
        member_offsets = np.cumsum(sizes) - sizes
        cell_indices += (member_indices - member_offsets[cell_return_ids]) * strides[
            cell_return_ids
        ]
        coords = (
            (entry_indices - offsets[entry_return_ids])
            // strides[entry_return_ids]
            % sizes[entry_return_ids]
        )
        labels[name] = members.take(member_offsets[entry_return_ids] + coords)
        equations.append(
            _Equations(
                entry_indices - coords * strides[entry_return_ids],
                sizes[entry_return_ids] > 1,
            )
        )
    return labels, cell_indices, equations


def _solve(
    amounts: np.ndarray,
    wide_indices: np.ndarray,
    wide_amounts: np.ndarray,
    equations: list[_Equations],
) -> tuple[np.ndarray, np.ndarray]:
    """Fill the solvable gaps in ``amounts`` in place; return each entry's solving round (0 if none) and dimension.

    ``wide_amounts`` holds, as scaled integers, the amounts that are at least a billion or have over six decimal places.
    """
    gaps = np.flatnonzero(np.isnan(amounts))
    amounts[wide_indices] = 0
    parts = np.divmod(
        np.rint(np.nan_to_num(amounts) * _MILLION).astype(np.int64), _MILLION
    )
    residuals = [
        _standard_residuals(parts, total_indices, gaps)
        for total_indices, _ in equations
    ]
    rounds, dimensions = np.zeros((2, len(amounts)), np.int32)

    def apply_amounts(indices: np.ndarray, scaled_amounts: np.ndarray) -> None:
        amounts[indices] = scaled_amounts / _SCALE_FACTOR
        for (total_indices, _), residual in zip(equations, residuals):
            np.add.at(
                residual,
                total_indices[indices],
                np.where(
                    total_indices[indices] == indices, scaled_amounts, -scaled_amounts
                ),
            )

    apply_amounts(wide_indices, wide_amounts)
    for round_no in count(1):
        solved = []
        for dimension, ((total_indices, has_others), residual) in enumerate(
            zip(equations, residuals)
        ):
            solvable = gaps[
                (np.bincount(total_indices[gaps])[total_indices[gaps]] == 1)
                & has_others[gaps]
                & (rounds[gaps] == 0)
            ]
            scaled_amounts = np.where(
                total_indices[solvable] == solvable,
                -residual[total_indices[solvable]],
                residual[total_indices[solvable]],
            )
            indices = solvable[scaled_amounts >= 0]
            rounds[indices], dimensions[indices] = round_no, dimension
            solved.append((indices, scaled_amounts[scaled_amounts >= 0]))
        if not rounds[gaps].any():
            return rounds, dimensions
        for indices, scaled_amounts in solved:
            apply_amounts(indices, scaled_amounts)
        gaps = gaps[rounds[gaps] == 0]


def _standard_residuals(
    parts: tuple[np.ndarray, np.ndarray], total_indices: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Compute total minus other entries for each equation with a gap, as an unbounded scaled int at the total's index."""
    signs = np.where(total_indices == np.arange(len(total_indices)), 1, -1)
    sums = np.zeros((2, len(total_indices)), np.int64)
    for part_sums, part in zip(sums, parts):
        np.add.at(part_sums, total_indices, signs * part)
    units, millionths = sums[:, total_indices[gaps]].astype(object)
    residuals = np.zeros(len(total_indices), object)
    residuals[total_indices[gaps]] = (units * _MILLION + millionths) * (
        _SCALE_FACTOR // _MILLION
    )
    return residuals
