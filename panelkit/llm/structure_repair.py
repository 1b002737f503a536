"""Detect structural defects in conversations and apply the minimum-cost edits that make their roles alternate.

A valid conversation is either empty or has an optional system turn followed by pairs of user and assistant turns.
Roles are identified by their first character. :mod:`panelkit.llm.edit_scripts` computes the edits.

A short conversation is repaired within its partition after one shuffle. A long one is split into sections whose
boundaries act as additional checkpoints. A backward pass and a forward pass propagate only a few numbers per
section, after which each section is repaired in its own task.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    lit,
    max_by,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelkit.llm.batches import map_partitions
from panelkit.llm.conversations import (
    SECTION_TURNS,
    sha256_by_group,
    normalize_turns,
    split_by_length,
)
from panelkit.llm.edit_scripts import (
    BLANK,
    DUPLICATE,
    ROLE_INITIALS,
    SOUND,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
    EditPlanner,
    min_plus,
)
from panelkit.operators.hot_keys import with_group_aggregates
from panelkit.workspace import materialize

REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_SECTION_KEY = ("conversation", "section")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITESPACE = " \t\n\v\f\r"
_REPAIR_SCHEMA = (
    "section long, "
    + "".join(f"{name} long, " for name in REPAIR_METRICS)
    + "audit string, turns array<struct<role: string, text: string>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn`` (an integer), ``role`` and ``text``. Other columns are ignored.

    Returns one row per conversation, or one per ``section``, with ``is_cut`` set, if it exceeds ``section_turns`` rows:

    * ``blank``, ``duplicate`` and ``truncated`` count rows by their first matching defect: only ASCII whitespace;
      the same role and text as an earlier row; a last non-whitespace character other than ``.``, ``!`` or ``?``.
    * ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
    * ``audit`` has one letter per edit: Delete, Insert an empty turn, Keep or Reassign the role. Blank and duplicate
      rows are always deleted. It is the first minimum-``cost`` script in ASCII order, and ``turns`` is its result.

    A null role or text is treated as empty, and texts are read in full. Rows are ordered by ``turn``, nulls first,
    then by role and text; a repeated row counts as a duplicate. Rows with a null ``conv_id`` form one conversation.
    Empty input returns no rows.
    """
    planner = EditPlanner(costs)
    short_df, long_df = split_by_length(
        normalize_turns(turns), _SORT_COLUMNS, section_turns
    )
    repaired = _repair_short_conversations(short_df, planner).withColumn(
        "is_cut", lit(False)
    )
    if long_df is None:
        return repaired
    return repaired.union(
        materialize(
            _repair_long_conversations(long_df, planner, section_turns)
        ).withColumn("is_cut", lit(True))
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs into rows of ``conv_id``, ``turn``, ``role`` and ``text``, numbering turns consecutively from 0.

    Turns flagged ``is_inserted`` have empty text; fill them in or drop their conversations before training. Section
    offsets are computed from lengths alone, so a long conversation's texts are never collected in a single task.
    """
    repairs = materialize(
        repairs.select(
            struct("conv_id").alias("conversation"), "section", "is_cut", "turns"
        )
    )
    long_repairs = repairs.filter("is_cut")
    length = col("length")
    start = (
        F.sum(length).over(Window.partitionBy("conversation").orderBy("section"))
        - length
    )
    offsets = long_repairs.select(*_SECTION_KEY, size("turns").alias("length")).select(
        *_SECTION_KEY, start.alias("start")
    )
    sections = (
        repairs.filter("NOT is_cut")
        .withColumn("start", lit(0))
        .unionByName(long_repairs.join(offsets, list(_SECTION_KEY)))
    )
    return sections.select(
        "conversation.conv_id", "start", posexplode("turns").alias("place", "said")
    ).select(
        "conv_id",
        expr("start + place AS turn"),
        "said.*",
        expr("said.text = '' AS is_inserted"),
    )


def summarize_repairs(
    repairs: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its :data:`REPAIR_METRICS`, ``audit`` and ``repaired_sha256``.

    The digest covers ``role:text`` of each turn, joined by newlines. A ``conv_id`` that is listed in
    ``conversations`` but had no rows to repair gets zeros, an empty audit and the digest of the empty string.
    """
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    short_summary = repairs.filter("NOT is_cut").select(
        "conv_id", *REPAIR_METRICS, "audit", sha2(lines, 256).alias("sha256")
    )

    long_repairs = repairs.filter("is_cut").withColumn(
        "conversation", struct("conv_id")
    )
    audit = array_join(
        sort_array(collect_list(struct("section", "audit")))["audit"], ""
    )
    totals = long_repairs.groupBy("conversation").agg(
        *(F.sum(name).alias(name) for name in REPAIR_METRICS), audit.alias("audit")
    )
    digests = sha256_by_group(
        long_repairs.filter("size(turns) > 0"), ["conversation"], "section", lines, "\n"
    )
    summary = short_summary.union(
        totals.join(digests, "conversation", "left").select(
            "conversation.*", *short_summary.columns[1:]
        )
    )

    if conversations is not None:
        listed_ids = conversations.select(col("conv_id").alias("listed_id")).distinct()
        summary = summary.join(listed_ids, expr("conv_id <=> listed_id"), "full")
        summary = summary.withColumn("conv_id", coalesce("conv_id", "listed_id")).drop(
            "listed_id"
        )
    summary = summary.withColumn(
        "repaired_sha256", coalesce("sha256", sha2(lit(""), 256))
    ).drop("sha256")
    return summary.fillna(dict.fromkeys(REPAIR_METRICS, 0) | {"audit": ""})


def _encode_turn_kind(is_duplicate: Column) -> Column:
    """Encode a row's defect and role initial as the single integer that :class:`EditPlanner` expects."""
    trimmed = rtrim("text", lit(_WHITESPACE))
    defect = (
        when(trimmed == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?"), SOUND
        )
        .otherwise(TRUNCATED)
    )
    role_codes = (
        when(col("role").startswith(initial), code)
        for code, initial in enumerate(ROLE_INITIALS)
    )
    return defect * len(ROLE_INITIALS) + coalesce(
        *role_codes, lit(len(ROLE_INITIALS) - 1)
    )


def _repair_short_conversations(turns: DataFrame, planner: EditPlanner) -> DataFrame:
    def repair_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conversation_rows in groupby(rows, itemgetter(0)):
            yield conv_id, 0, *_repair_section(
                planner, [row[1:] for row in conversation_rows]
            )

    duplicate_rank = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    ordered = turns.repartition("conv_id").withColumn("copy_no", duplicate_rank)
    ordered = ordered.sortWithinPartitions("conv_id", *_SORT_COLUMNS, "copy_no")
    rows = ordered.select(
        "conv_id", *_SORT_COLUMNS, _encode_turn_kind(col("copy_no") > 1).alias("kind")
    )
    return map_partitions(rows, repair_partition, ["conv_id"], _REPAIR_SCHEMA)


def _repair_long_conversations(
    numbered_turns: DataFrame, planner: EditPlanner, section_turns: int
) -> DataFrame:
    def repair_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section, context), section_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            yield conv_id, section, *_repair_section(
                planner, [row[3:] for row in section_rows], **context
            )

    content_hash = sha2(concat_ws(":", F.length("role"), "role", "text"), 256)
    keyed = materialize(
        numbered_turns.withColumns(
            {"conversation": struct("conv_id"), "content": content_hash}
        )
    )
    keyed = with_group_aggregates(
        keyed, ["conversation", "content"], "place", {"first_place": (F.min, "place")}
    )
    section = expr(f"(place - 1) div {section_turns:d}")
    kind = _encode_turn_kind(col("place") > col("first_place"))
    rows = materialize(
        keyed.select(
            "conversation",
            section.alias("section"),
            "place",
            *_SORT_COLUMNS,
            kind.alias("kind"),
        )
    )
    partitioned = rows.join(
        _build_section_contexts(rows, planner), list(_SECTION_KEY)
    ).repartition(*_SECTION_KEY)
    ordered = partitioned.sortWithinPartitions(*_SECTION_KEY, "place")
    ordered = ordered.select(
        "conversation.conv_id", "section", "context", *_SORT_COLUMNS, "kind"
    )
    return map_partitions(ordered, repair_partition, ["conv_id"], _REPAIR_SCHEMA)


def _build_section_contexts(rows: DataFrame, planner: EditPlanner) -> DataFrame:
    """Build the ``context`` that :func:`_repair_section` needs to repair each section independently."""

    def compute_transfer_matrices(sections: Iterable[tuple]) -> Iterator[tuple]:
        return ((*key, planner.transfer(kinds)) for *key, kinds in sections)

    def propagate_costs_backward(sections: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, sections_desc in groupby(sections, itemgetter(0)):
            remaining_costs = None
            for _, section, transfer_matrix in sections_desc:
                yield conversation, section, remaining_costs
                remaining_costs = min_plus(
                    transfer_matrix, remaining_costs or planner.closing_costs
                )

    def compute_exit_states(sections: Iterable[tuple]) -> Iterator[tuple]:
        for *key, last_turn, remaining_costs, kinds in sections:
            paths = (
                list(
                    planner.walk(kinds, state, remaining_costs or planner.closing_costs)
                )
                for state in STATES
            )
            yield *key, last_turn, remaining_costs, [moves[-1].state for moves in paths]

    def propagate_states_forward(sections: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, sections_asc in groupby(sections, itemgetter(0)):
            state, previous_turn = START, None
            for _, section, last_turn, remaining_costs, exit_states in sections_asc:
                yield conversation, section, previous_turn, remaining_costs, state
                state = exit_states[state]
                previous_turn = last_turn

    sections = materialize(
        rows.groupBy(*_SECTION_KEY).agg(
            sort_array(collect_list(struct("place", "kind")))["kind"].alias("kinds"),
            max_by(array("turn", "kind"), "place").alias("last"),
        )
    )
    contexts = map_partitions(
        sections.select(*_SECTION_KEY, "kinds"),
        compute_transfer_matrices,
        _SECTION_KEY,
        "transfer array<array<double>>",
    )
    contexts = contexts.repartition("conversation").sortWithinPartitions(
        "conversation", desc("section")
    )
    contexts = sections.join(
        map_partitions(
            contexts, propagate_costs_backward, _SECTION_KEY, "after array<double>"
        ),
        list(_SECTION_KEY),
    )
    passthrough_cols = [*_SECTION_KEY, "last", "after"]
    contexts = map_partitions(
        contexts.select(*passthrough_cols, "kinds"),
        compute_exit_states,
        passthrough_cols,
        "exit_states array<int>",
    )
    contexts = map_partitions(
        contexts.repartition("conversation").sortWithinPartitions(*_SECTION_KEY),
        propagate_states_forward,
        passthrough_cols,
        "state int",
    )
    return contexts.select(
        *_SECTION_KEY,
        struct("state", "after", col("last").alias("previous")).alias("context"),
    )


def _repair_section(
    planner: EditPlanner,
    rows: Sequence[tuple],
    state: int = START,
    after: Sequence[float] | None = None,
    previous: Sequence[int | None] | None = None,
) -> tuple:
    """Return the metrics, audit and repaired turns for consecutive (turn, role, text, kind) rows.

    ``state`` is the entry state and ``previous`` is the turn and kind of the preceding row. ``after`` holds the cost
    of completing the conversation from each exit state, or is ``None`` if these rows end the conversation.
    """
    kinds = [row[-1] for row in rows]
    moves = list(planner.walk(kinds, state, after or planner.closing_costs))
    turns = []
    for (_, role, text, _), move in zip(rows, moves):
        turns += [(inserted_role, "") for inserted_role in move.inserted]
        if not move.audit.endswith("D"):
            turns.append((move.new_role or role, text))
    if after is None:
        moves.append(planner.closings[moves[-1].state])
        turns += [(inserted_role, "") for inserted_role in moves[-1].inserted]

    gaps = illegal_transitions = 0
    for (turn, kind), (next_turn, next_kind) in pairwise(
        filter(None, [previous, *map(itemgetter(0, -1), rows)])
    ):
        gaps += 0 if turn is None else max(0, next_turn - turn - 1)
        illegal_transitions += (
            ROLE_INITIALS[kind % len(ROLE_INITIALS)]
            + ROLE_INITIALS[next_kind % len(ROLE_INITIALS)]
            not in _VALID_ROLE_TRANSITIONS
        )
    defects = [kind // len(ROLE_INITIALS) for kind in kinds]
    metrics = (
        gaps,
        *map(defects.count, (BLANK, DUPLICATE, TRUNCATED)),
        illegal_transitions,
        sum(move.cost for move in moves),
    )
    return *metrics, "".join(move.audit for move in moves), turns
