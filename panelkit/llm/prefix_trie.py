"""Build a prefix trie of conversation turns and count the tokens that prefix sharing would save.

Texts are hashed to labels before any shuffle. Conversations are sorted by label and split into evenly sized shards,
which avoids skew even if a third of them share a first turn or are identical. Metrics are computed per shard
(:mod:`panelkit.llm.trie_shards`), and only nodes on the shards' boundary paths (their *spines*) are merged.

Long conversations are split into sections. A section's root node represents all preceding turns, so sections can be
sorted and processed independently; metrics from later sections are then propagated to earlier ones.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    desc,
    element_at,
    expr,
    get,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from panelkit.llm.batches import use_small_batches
from panelkit.llm.conversations import (
    SECTION_TURNS,
    sha256_by_group,
    normalize_turns,
    split_by_length,
)
from panelkit.llm.frames import materialize_ids
from panelkit.llm.trie_shards import LABEL_BYTES, SHARD_NODE_SCHEMA, compute_shard_nodes
from panelkit.operators.reshape import union_all
from panelkit.workspace import materialize

NODE_KEYS = ("conv_id", "depth")

_SECTION_KEYS = ("conv_id", "section")
_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_LATER_SECTION_COLUMNS = ("later_leaves", "later_savings")


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    ``nodes`` has one row per node, keyed by its minimum member ``conv_id`` and its ``depth`` in turns. Each row holds
    the ``parent_conv_id`` (null at the root), the member and child counts, and the ``n_tokens`` of the last turn.
    ``n_leaves`` and ``saved_tokens`` (tokens duplicated by all members but one) cover the node and its descendants.

    ``endings`` holds in ``ends`` the members that end at each node, in ascending order. Long lists span several rows.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of their comma-separated ``ends``."""
        ends_csv = array_join(col("ends").cast("array<string>"), ",")
        digests = sha256_by_group(
            self.endings, NODE_KEYS, get("ends", 0), ends_csv, ","
        )
        nodes = self.nodes.join(digests, list(NODE_KEYS), "left")
        return nodes.withColumn(
            "ends_sha256", coalesce("sha256", sha2(lit(""), 256))
        ).drop("sha256")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    section_turns: int = SECTION_TURNS,
) -> PrefixTrie:
    """Build the trie from ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Other columns are ignored.

    ``conversations`` may supply additional ``conv_id`` values; a conversation without turns belongs only to the root.
    Tokens are words separated by ASCII whitespace. Turns are compared on role and full text, using 128 bits of their
    SHA-256 digest.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by digest.
    Duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped. Empty input produces no nodes.
    """
    role, text = col("role"), col("text")
    hashed_turns = normalize_turns(turns).select(
        col("conv_id").cast("long"),
        "turn",
        _hash_label(concat(length(role).cast("string"), lit(":"), role, text)).alias(
            "label"
        ),
        regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).alias("tokens"),
    )
    short_convs, long_convs = split_by_length(
        materialize(hashed_turns.dropna(subset="conv_id")),
        ["turn", "label"],
        section_turns - 1,
    )

    turn_struct = struct("turn", "label", "tokens").alias("step")
    first_section = lit(0).cast("long").alias("section")
    dfs = [short_convs.select("conv_id", first_section, turn_struct)]
    if conversations is not None:
        dfs.append(
            conversations.select(col("conv_id").cast("long"), first_section).dropna()
        )
    if long_convs is not None:
        dfs.append(
            long_convs.select(
                "conv_id",
                expr(f"(place - 1) div {section_turns:d} AS section"),
                turn_struct,
            )
        )
    sections = (
        union_all(dfs)
        .groupBy(*_SECTION_KEYS)
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    sections = sections.select(
        *_SECTION_KEYS,
        unhex(array_join(transform("steps.label", F.hex), "")).alias("labels"),
        col("steps.tokens").alias("tokens"),
    )
    if long_convs is None:
        return _compute_trie_metrics(
            _sections_to_paths(sections, _root_label(), lit(0)), section_turns
        )
    paths = materialize(_build_chained_paths(materialize(sections), section_turns))
    later_nodes = _compute_trie_metrics(
        paths.filter("section > 0"), section_turns
    ).nodes
    return _compute_trie_metrics(
        _with_later_section_metrics(paths, later_nodes, section_turns), section_turns
    )


def _hash_label(content: Column) -> Column:
    return unhex(left(sha2(content, 256), lit(2 * LABEL_BYTES)))


def _root_label() -> Column:
    return lit(bytes(LABEL_BYTES))


def _sections_to_paths(
    sections: DataFrame, root_label: Column, root_tokens: Column
) -> DataFrame:
    """Prepend each section's root node to its turns."""
    return sections.select(
        *_SECTION_KEYS,
        concat(root_label, coalesce("labels", lit(b""))).alias("path"),
        array_prepend(coalesce("tokens", array()), root_tokens).alias("tokens"),
        *(lit(0).cast("long").alias(name) for name in _LATER_SECTION_COLUMNS),
    )


def _build_chained_paths(sections: DataFrame, section_turns: int) -> DataFrame:
    """Build all section paths. The last node of a full section is the root of the next, which may have no turns."""
    cumulative_window = Window.partitionBy("conv_id").orderBy("section")
    digest = sha2(concat(col("section").cast("string").cast("binary"), "labels"), 256)
    digest_parts = (
        conv(substring(digest, 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)
    )
    full_sections = sections.filter(size("tokens") == section_turns).select(
        *_SECTION_KEYS,
        array(*digest_parts).alias("digest"),
        element_at("tokens", -1).alias("top_tokens"),
    )
    prefix_hash = concat_ws(
        ",", *(bit_xor(col("digest")[i]).over(cumulative_window) for i in range(4))
    )
    roots = full_sections.select(
        *_SECTION_KEYS, _hash_label(prefix_hash).alias("top"), "top_tokens"
    ).withColumn("section", col("section") + 1)
    sections_with_roots = sections.join(roots, list(_SECTION_KEYS), "full")
    return _sections_to_paths(
        sections_with_roots,
        coalesce("top", _root_label()),
        coalesce("top_tokens", lit(0)),
    )


def _with_later_section_metrics(
    paths: DataFrame, later_nodes: DataFrame, section_turns: int
) -> DataFrame:
    """Add to each path the leaf count and token savings of the later-section nodes keyed by its ``conv_id``."""
    section_metrics = later_nodes.groupBy(
        "conv_id", expr(f"depth div {section_turns:d} - 1 AS section")
    ).agg(
        count_if(col("n_children") == 0).alias("later_leaves"),
        F.sum((col("n_convs") - 1) * col("n_tokens")).alias("later_savings"),
    )
    non_final_sections = paths.filter("section > 0").select(
        "conv_id", (col("section") - 1).alias("section")
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("section"))
    later_metrics = non_final_sections.join(
        section_metrics, list(_SECTION_KEYS), "left"
    ).withColumns({n: F.sum(n).over(reverse_window) for n in _LATER_SECTION_COLUMNS})
    return (
        paths.drop(*_LATER_SECTION_COLUMNS)
        .join(later_metrics, list(_SECTION_KEYS), "left")
        .fillna(0, _LATER_SECTION_COLUMNS)
    )


def _compute_trie_metrics(paths: DataFrame, section_turns: int) -> PrefixTrie:
    """Sort the paths, compute node metrics with each Arrow batch as one shard, and merge the shards."""
    use_small_batches(paths.sparkSession)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = materialize(
        sorted_paths.withColumn("row_id", monotonically_increasing_id()).mapInArrow(
            lambda shards: (
                compute_shard_nodes(shard, section_turns) for shard in shards
            ),
            SHARD_NODE_SCHEMA,
        )
    )
    spine_nodes, _ = materialize_ids(
        _compute_partial_spine_metrics(
            shard_nodes.filter("spine_key IS NOT NULL").drop("ends")
        )
    )

    # A shard sees only its own members of a spine node, so update node and parent ids to the global minimum conv_id.
    for position_col, id_col in (
        ("place", "conv_id"),
        ("parent_place", "parent_conv_id"),
    ):
        global_ids = spine_nodes.select(
            "shard", col("place").alias(position_col), col("conv_id").alias("smallest")
        )
        shard_nodes = (
            shard_nodes.join(global_ids, ["shard", position_col], "left")
            .withColumn(id_col, least(id_col, "smallest"))
            .drop("smallest")
        )

    # A stub and the next section's root are the same node: the stub supplies the parent and the root the metrics.
    is_section_boundary = expr("is_stub OR parent_place < 0")
    interior_nodes = shard_nodes.filter("spine_key IS NULL")
    parents = spine_nodes.select(
        "shard",
        col("place").alias("parent_place"),
        col("conv_id").alias("parent_conv_id"),
    )
    partial_metrics = spine_nodes.join(parents, ["shard", "parent_place"], "left")
    merged = (
        partial_metrics.unionByName(
            interior_nodes.filter(is_section_boundary).select(partial_metrics.columns)
        )
        .groupBy(*NODE_KEYS)
        .agg(
            F.min("parent_conv_id").alias("parent_conv_id"),
            *(
                expr(f"sum({name}) FILTER (WHERE NOT is_stub) AS {name}")
                for name in _METRIC_COLUMNS
            ),
            F.max("n_tokens").alias("n_tokens"),
        )
    )
    nodes = (
        interior_nodes.filter(~is_section_boundary).select(merged.columns).union(merged)
    )
    return PrefixTrie(
        nodes,
        shard_nodes.filter("size(ends) > 0 AND NOT is_stub").select(*NODE_KEYS, "ends"),
    )


def _compute_partial_spine_metrics(spine_nodes: DataFrame) -> DataFrame:
    """Return each shard's spine nodes with their global ``conv_id`` and metrics that can be summed across shards.

    If a node also appears in an earlier shard, that shard holds its first member and counts it as a child.
    A leaf that also appears in a later shard is counted there, provided it is still a leaf.
    """
    shard_ranges = spine_nodes.groupBy("spine_key").agg(
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
        F.min("conv_id").alias("smallest"),
    )
    in_earlier_shard = col("shard") > col("first_shard")
    in_later_shard = col("shard") < col("last_shard")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("place"))

    def sum_along_spine(is_on_spine: Column, value: Column) -> Column:
        return when(
            is_on_spine,
            F.sum(when(is_on_spine, value.cast("long"))).over(bottom_up_window),
        ).otherwise(0)

    return spine_nodes.join(shard_ranges, "spine_key").select(
        "shard",
        "place",
        "parent_place",
        "is_stub",
        col("smallest").alias("conv_id"),
        "depth",
        "n_convs",
        (
            col("n_children")
            - (sum_along_spine(in_earlier_shard, lit(1)) > 1).cast("long")
        ).alias("n_children"),
        (
            col("n_leaves")
            - sum_along_spine(in_later_shard, expr("n_children = 0 AND NOT is_stub"))
        ).alias("n_leaves"),
        (
            col("saved_tokens") + sum_along_spine(in_earlier_shard, col("n_tokens"))
        ).alias("saved_tokens"),
        "n_tokens",
    )
