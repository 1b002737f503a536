"""Render conversations as training text with a loss mask, and validate the output with a round-trip parse.

A text can contain the template's own markers, by accident or to impersonate another speaker. So every turn is
rendered, read back by a strict parser and compared with its source, with more escaping applied until the two
match. Content with no conflicts is left unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, expr, isnull

from panelkit.llm.batches import map_partitions
from panelkit.llm.conversations import normalize_turns, split_by_length

# Strings that common tokenizers and chat templates treat as control tokens.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

# Longer conversations are split into sections of this many turns, each processed by one task.
SECTION_TURNS = 4096

TRAINED_ROLES = ("assistant",)
PART_CHARS = 1 << 20

# An escaped character is its code point in hexadecimal, as in \u{3c}.
_ESCAPE = re.compile(r"\\u\{(10[0-9a-f]{4}|[0-9a-f]{1,5})\}")


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


def unescape(content: str) -> str:
    """Decode the escape sequences in a role or text."""
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), content)


class ChatTemplate:
    """A chat template with the grammar ``(opening role separator text closing)*``.

    No role or text may contain a marker, with or without its surrounding whitespace, or a ``reserved``
    string. A whitespace-only separator is forbidden only in roles.
    """

    def __init__(
        self,
        opening: str,
        separator: str,
        closing: str,
        reserved: Sequence[str] = CONTROL_STRINGS,
    ) -> None:
        if not (opening.strip() and separator and closing.strip()):
            raise ValueError(
                "a template needs a visible opening, a separator and a visible closing"
            )
        controls = [
            marker.strip()
            for marker in (opening, separator, closing, *reserved)
            if marker.strip()
        ]
        if any(
            marker[0] in "\\u{}0123456789abcdef" for marker in (*controls, separator)
        ):
            raise ValueError(
                "a marker must not start with a character that escapes are written in"
            )
        self.opening = opening
        self.separator = separator
        self.closing = closing
        self._role_end = _compile_alternation(separator, *controls)
        self._text_end = _compile_alternation(closing, *controls)
        self._conflicts = list(
            zip(
                _build_escape_patterns(separator, *controls),
                _build_escape_patterns(closing, *controls),
            )
        )

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse formatted text into turns in one left-to-right pass. Return None if it violates the grammar."""
        turns, pos = [], 0
        while pos < len(formatted):
            role_start = pos + len(self.opening)
            role_end = formatted.startswith(
                self.opening, pos
            ) and self._role_end.search(formatted, role_start)
            if not role_end or role_end[0] != self.separator:
                return None
            text_end = self._text_end.search(formatted, role_end.end())
            if not text_end or text_end[0] != self.closing:
                return None
            start = role_end.end()
            end = text_end.start()
            pos = text_end.end()
            role = formatted[role_start : role_end.start()]
            turns.append(
                Turn(unescape(role), unescape(formatted[start:end]), start, end)
            )
        return turns

    def render(self, role: str, text: str) -> str:
        """Render one turn with the lowest escaping level that round-trips through the parser."""
        for role_pattern, text_pattern in self._conflicts:
            escaped = _escape(role, role_pattern), _escape(text, text_pattern)
            formatted = self.opening + self.separator.join(escaped) + self.closing
            if [turn[:2] for turn in self.parse(formatted) or ()] == [(role, text)]:
                return formatted
        raise ValueError(
            "the template's markers overlap, so that its own output can't be parsed"
        )


def _compile_alternation(*markers: str) -> re.Pattern:
    return re.compile("|".join(map(re.escape, markers)))


def _build_escape_patterns(*markers: str) -> list[re.Pattern | None]:
    """Build one pattern per escaping level.

    The levels escape: nothing; markers; markers and literal escape sequences; any character that could start either.
    """
    any_marker = _compile_alternation(*markers).pattern
    return [
        None,
        re.compile(f"(?s)(?={any_marker})."),
        re.compile(f"(?s)(?={any_marker}|{_ESCAPE.pattern})."),
        _compile_alternation("\\", *(marker[0] for marker in markers)),
    ]


def _escape(content: str, pattern: re.Pattern | None) -> str:
    return (
        pattern.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", content)
        if pattern
        else content
    )


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are ignored.

    Returns ``conv_id``, ``section``, ``part``, ``formatted`` and ``loss_spans``: the offsets in ``formatted`` of the
    texts of ``trained_roles``, in code points with the end exclusive. A typical conversation produces one row. One
    with more than :data:`SECTION_TURNS` turns is distributed across tasks in sections, and a section longer than
    ``part_chars`` is split into parts at turn boundaries. Turns are escaped and validated before the shuffle, and
    only concatenated after it.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output.
    """
    short_df, long_df = _format_by_length(turns, template, trained_roles, part_chars)
    return short_df if long_df is None else short_df.union(long_df)


def audit_chats(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse the output of :func:`format_chats` into one row of counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed for each of the ``n_turns``. ``loss_sha256`` covers
    the ``loss_chars`` under the loss mask, unescaped. ``formatted_chars`` is the total length of all parts. Partial
    digests can't be merged, so the parts of a conversation are streamed sequentially through a single task.
    """
    shuffled = formatted.repartition("conv_id")
    return _audit_sorted_parts(
        shuffled.sortWithinPartitions("conv_id", asc_nulls_last("section"), "part"),
        template,
    )


def format_and_audit(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Combine :func:`format_chats` and :func:`audit_chats`. Only multi-section conversations are shuffled twice."""
    short_df, long_df = _format_by_length(turns, template, TRAINED_ROLES, PART_CHARS)
    audit = _audit_sorted_parts(short_df, template)
    return audit if long_df is None else audit.union(audit_chats(long_df, template))


def _format_by_length(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    part_chars: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the formatted single-section conversations and the multi-section ones (None if there are none)."""

    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        """Render turns without the closing marker, so that they sort by role and text."""
        rendered = map(template.render, roles.to_pylist(), texts.to_pylist())
        return pa.array(
            (turn.removesuffix(template.closing) for turn in rendered), pa.string()
        )

    def build_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            for part, fragments in enumerate(
                _chunk_fragments(
                    (row[2] + template.closing for row in group), part_chars
                )
            ):
                formatted = "".join(fragments)
                parsed = template.parse(formatted)
                if parsed is None or len(parsed) != len(fragments):
                    raise ValueError(
                        f"the turns of conversation {conv_id} don't parse back once they are joined"
                    )
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role in trained_roles
                ]
                yield conv_id, section, part, formatted, spans

    keys = ["conv_id", "section"]
    order = ["is_unnumbered", "turn", "content"]

    def concat_turns(df: DataFrame, section_expr: str) -> DataFrame:
        ordered = (
            df.withColumn("section", expr(section_expr))
            .repartition(*keys)
            .sortWithinPartitions(*keys, *order)
        )
        part_schema = (
            "part int, formatted string, loss_spans array<struct<start: int, end: int>>"
        )
        return map_partitions(
            ordered.select(*keys, "content"), build_parts, keys, part_schema
        )

    content = arrow_udf(render, "string")("role", "text").alias("content")
    rendered = normalize_turns(turns).select(
        "conv_id", isnull("turn").alias("is_unnumbered"), "turn", content
    )
    short, long = split_by_length(rendered, order, SECTION_TURNS)
    return concat_turns(short, "0L"), (
        None if long is None else concat_turns(long, f"(place - 1) div {SECTION_TURNS}")
    )


def _audit_sorted_parts(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Audit formatted rows. Each conversation's parts must be contiguous and sorted within one partition."""

    def compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                parsed = template.parse(text)
                if parsed is None:
                    raise ValueError(
                        f"conversation {conv_id} isn't written in this template"
                    )
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_digest.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
                )
                loss_digest.update(loss_text.encode())
                n_turns += len(parsed)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars

    return map_partitions(
        formatted.select("conv_id", "formatted", "loss_spans"),
        compute_digests,
        ["conv_id"],
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _chunk_fragments(fragments: Iterable[str], max_chars: int) -> Iterator[list[str]]:
    """Group consecutive fragments into chunks of at most ``max_chars``. An oversized fragment gets its own chunk."""
    chunk, size = [], 0
    for fragment in fragments:
        if chunk and size + len(fragment) > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(fragment)
        size += len(fragment)
    yield chunk
