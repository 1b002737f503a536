"""Compute trie statistics for one shard: a contiguous range of sorted paths, encoded as balanced parentheses.

A *path* is the sequence of node labels that a conversation visits, starting at the root of its section. Only the
shard's two *spines*, the nodes on its first and last paths, can also occur in other shards.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelkit.llm.batches import lengths_to_offsets, concat_ranges, utf8_buffers
from panelkit.llm.parentheses import BalancedParentheses

LABEL_BYTES = 16

SHARD_NODE_SCHEMA = (
    "shard long, place long, parent_place long, spine_key binary, is_stub boolean, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, n_tokens long, "
    "ends array<long>"
)


def compute_shard_nodes(paths: pa.RecordBatch, section_turns: int) -> pa.RecordBatch:
    """Return the trie nodes of sorted paths in preorder, as :data:`SHARD_NODE_SCHEMA` rows with shard-local statistics.

    A node ``section_turns`` levels below its section's root is a *stub*: it is the root of the next section, and its
    subtree totals are supplied by the ``later_leaves`` and ``later_savings`` columns of ``paths``.
    """
    data, offsets = utf8_buffers(paths["path"])
    starts = offsets[:-1] // LABEL_BYTES
    lengths = np.diff(offsets) // LABEL_BYTES
    lcp = _common_prefix_lengths(data.view(f"V{LABEL_BYTES}"), starts, lengths)
    n_opened = lengths - lcp
    n_closed = lengths - np.append(lcp[1:], 0)

    # An extra pair of parentheses acts as a virtual root over the tries of all sections.
    run_lengths = np.concatenate(
        [[1, 0], np.column_stack([n_opened, n_closed]).ravel(), [0, 1]]
    )
    bits = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    tree = BalancedParentheses(bits)
    open_pos = np.flatnonzero(bits)[1:]
    close_pos = tree.find_close(open_pos)
    node_index = np.arange(len(open_pos))
    subtree_end = tree.rank(close_pos) - 1
    parent = tree.rank(tree.enclose(open_pos)) - 1
    level = tree.excess(open_pos) - 2

    # Every path ends at the most recently opened node, so the paths through a node form a contiguous range.
    terminal_nodes = np.cumsum(n_opened) - 1
    path_offsets = lengths_to_offsets(
        np.bincount(terminal_nodes, minlength=len(node_index))
    )
    path_start = path_offsets[node_index]
    path_stop = path_offsets[subtree_end]

    def sum_over_subtree(node_values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(node_values)
        return prefix_sums[subtree_end] - prefix_sums[node_index]

    def sum_over_paths(column: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(paths[column].to_numpy())
        return prefix_sums[path_stop] - prefix_sums[path_start]

    is_stub = level == section_turns
    n_convs = path_stop - path_start
    n_tokens = np.where(
        is_stub,
        0,
        paths["tokens"].flatten().to_numpy()[concat_ranges(starts + lcp, n_opened)],
    )
    n_local_leaves = tree.leaf_rank(close_pos) - tree.leaf_rank(open_pos)
    min_conv_ids = _range_minimums(paths["conv_id"].to_numpy(), path_start, path_stop)
    spine_keys = np.full(len(node_index), None)
    spine_keys[path_start == 0] = list(_prefix_keys(paths["path"][0].as_py()))
    spine_keys[path_stop == len(paths)] = list(_prefix_keys(paths["path"][-1].as_py()))
    return pa.record_batch(
        {
            "shard": np.full(len(node_index), paths["row_id"][0].as_py()),
            "place": node_index,
            "parent_place": parent,
            "spine_key": pa.array(spine_keys, pa.binary()),
            "is_stub": is_stub,
            "conv_id": min_conv_ids,
            "depth": paths["section"].to_numpy()[path_start] * section_turns + level,
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=parent < 0),
            "n_convs": n_convs,
            "n_children": np.bincount(parent + 1, minlength=len(node_index) + 1)[1:],
            "n_leaves": n_local_leaves
            - sum_over_subtree(is_stub)
            + sum_over_paths("later_leaves"),
            "saved_tokens": sum_over_subtree((n_convs - 1) * n_tokens)
            + sum_over_paths("later_savings"),
            "n_tokens": n_tokens.astype(np.int64),
            "ends": pa.ListArray.from_arrays(
                path_offsets.astype(np.int32), paths["conv_id"]
            ),
        }
    )


def _common_prefix_lengths(
    labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each path's longest common prefix (LCP) length with the previous path. Paths must be non-empty."""
    limits = np.minimum(lengths[1:], lengths[:-1])
    is_mismatch = (
        labels[concat_ranges(starts[1:], limits)]
        != labels[concat_ranges(starts[:-1], limits)]
    )
    bounds = np.where(is_mismatch, concat_ranges(0, limits), np.repeat(limits, limits))
    return np.append(0, np.minimum.reduceat(bounds, lengths_to_offsets(limits)[:-1]))


def _range_minimums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(
        np.append(values, 0), np.column_stack([starts, stops]).ravel()
    )[::2]


def _prefix_keys(path: bytes) -> Iterator[bytes]:
    """Hash each prefix of a path, giving each node a key that is stable across shards."""
    digest = hashlib.blake2b(digest_size=LABEL_BYTES)
    for start in range(0, len(path), LABEL_BYTES):
        digest.update(path[start : start + LABEL_BYTES])
        yield digest.digest()
