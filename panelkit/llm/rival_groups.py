"""Rule out links between large near-duplicate groups in a family without pairwise document comparisons.

A document's shingle overlap with another group as a whole is an upper bound on its overlap with any member of that
group. This count is computed for every document and rival group. Two documents can be near duplicates only if the
smaller of their two counts meets the similarity threshold for their sizes. The check runs on the few distinct
(count, size) pairs rather than on documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    collect_list,
    concat,
    exists,
    least,
    lpad,
    posexplode,
    sort_array,
    struct,
    unhex,
)

from panelkit.llm.batches import map_partitions, lengths_to_offsets, iter_rows
from panelkit.llm.frames import materialize_ids
from panelkit.llm.minhash import SimilarityConfig, build_shingle_sets
from panelkit.operators.hot_keys import spread
from panelkit.operators.reshape import union_all
from panelkit.workspace import materialize

# Each rival group in a family takes one bit of a long bitmask.
MAX_RIVALS = 63

_BLOCK_KEYS = ("family", "block")
_RIVAL_PAIR_KEYS = ("family", "bit", "rival")


def find_cross_group_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``family`` and ``node`` of members that may have a near duplicate in a rival group.

    ``members`` must also contain ``text``, a ``block`` of bounded size, the group's ``bit`` and the family's number
    of ``rivals``. Each text is shuffled twice.
    """
    block_masks = (
        spread(members, *_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS)
        .select(*_BLOCK_KEYS, "bit", "text")
    )
    block_masks = block_masks.mapInArrow(
        partial(_build_shingle_bitmasks, width=similarity.shingle_words),
        "family long, block long, shingle long, groups long",
    )
    block_masks = materialize(block_masks)
    family_masks = block_masks.groupBy("family", "shingle").agg(
        bit_or("groups").alias("groups")
    )
    shared_shingles = block_masks.drop("groups").join(
        materialize(family_masks.filter("bit_count(groups) > 1")), ["family", "shingle"]
    )
    packed_entry = concat(
        *(lpad(F.hex(name), 16, "0") for name in ("shingle", "groups"))
    )
    packed_table = unhex(array_join(sort_array(collect_list(packed_entry)), ""))
    lookup_tables = shared_shingles.groupBy(*_BLOCK_KEYS).agg(
        packed_table.alias("table")
    )

    partitioned = spread(
        union_all([members, lookup_tables]), *_BLOCK_KEYS
    ).sortWithinPartitions(*_BLOCK_KEYS, "node")
    overlaps = map_partitions(
        partitioned.select(*_BLOCK_KEYS, "table", "node", "bit", "rivals", "text"),
        partial(_count_shared_shingles, width=similarity.shingle_words),
        ["family", "node", "bit"],
        "size int, counts array<int>",
    )
    overlaps = (
        materialize(overlaps)
        .select("*", posexplode("counts").alias("rival", "common"))
        .filter("rival != bit")
    )

    def could_meet_threshold(other: Column) -> Column:
        return similarity.reached(
            least("common", other["common"]).cast("long"), col("size") + other["size"]
        )

    distinct_overlaps = materialize(
        overlaps.select(*_RIVAL_PAIR_KEYS, "common", "size").distinct()
    )
    min_sizes = distinct_overlaps.groupBy(*_RIVAL_PAIR_KEYS, "common").agg(
        F.min("size").alias("size")
    )
    reversed_pairs = min_sizes.groupBy(
        "family", col("rival").alias("bit"), col("bit").alias("rival")
    )
    paired_overlaps = distinct_overlaps.join(
        reversed_pairs.agg(collect_list(struct("common", "size")).alias("others")),
        list(_RIVAL_PAIR_KEYS),
    )
    candidate_overlaps, _ = materialize_ids(
        paired_overlaps.filter(exists("others", could_meet_threshold)).drop("others")
    )
    return (
        overlaps.join(candidate_overlaps, distinct_overlaps.columns, "left_semi")
        .select("family", "node")
        .distinct()
    )


def _shingles(text: str, width: int) -> np.ndarray:
    return build_shingle_sets(pa.array([text], pa.large_string()), width)[0]


def _build_shingle_bitmasks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct shingles, each with a bitmask of the groups that contain it in that block."""
    for (family, block), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        bits, shingle_sets = zip(
            *((bit, _shingles(text, width)) for *_, bit, text in rows)
        )
        all_shingles = np.concatenate(shingle_sets)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        occurrence_masks = np.repeat(1 << np.array(bits), list(map(len, shingle_sets)))[
            all_shingles.argsort()
        ]
        group_masks = np.bitwise_or.reduceat(
            occurrence_masks, lengths_to_offsets(counts)[:-1]
        )
        columns = (
            np.full(len(group_masks), family),
            np.full(len(group_masks), block),
            shingles.view(np.int64),
            group_masks,
        )
        yield pa.record_batch(list(columns), [*_BLOCK_KEYS, "shingle", "groups"])


def _count_shared_shingles(rows: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Count the shingles each member shares with each group. A block's lookup table must precede its members."""
    for (family, _), block_rows in groupby(rows, itemgetter(0, 1)):
        shingles = group_masks = np.zeros(1, np.uint64)
        for _, _, table, node, bit, n_rivals, text in block_rows:
            if table is not None:
                shingles, group_masks = (
                    np.frombuffer(table, ">u8")
                    .reshape(-1, 2)
                    .T.astype("<u8", order="C")
                )
                continue
            doc_shingles = _shingles(text, width)
            indices = np.searchsorted(shingles, doc_shingles).clip(
                max=len(shingles) - 1
            )
            membership_bits = np.unpackbits(
                group_masks[indices[shingles[indices] == doc_shingles]].view(np.uint8),
                bitorder="little",
            )
            yield family, node, bit, len(doc_shingles), membership_bits.reshape(-1, 64)[
                :, :n_rivals
            ].sum(axis=0).tolist()
