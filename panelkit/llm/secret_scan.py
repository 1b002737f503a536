"""Find and redact credentials in documents.

Matches of three simple patterns are always reported. Anything else that looks like base64, hexadecimal or a dotted
token is only a candidate: it is decoded, and reported if :mod:`panelkit.llm.key_formats` validates its structure.
"""

import re
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkit.llm.batches import make_text_udf
from panelkit.llm.frames import record, with_struct_fields
from panelkit.llm.key_formats import (
    from_base64,
    detect_private_key_kind,
    detect_token_kind,
)

Span = tuple[str, int, int]

PATTERN_KINDS = ("assign", "access", "hex")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_LOWER_HEX = "[0-9a-f]{16,}"

# The shortest private key, an Ed25519 key in PKCS #8, is 48 bytes.
_BASE64_RUN = "[A-Za-z0-9+/_-]{64,}={0,2}"
_BASE64_LINES = r"(?:[A-Za-z0-9+/]{60,76}\r?\n[ \t]*)+[A-Za-z0-9+/]*={0,2}"
_HEX_RUN = "[0-9A-Fa-f]{96,}"
_ARMOUR = (
    r"-----BEGIN [A-Z0-9 ]{1,40}-----((?:-{0,4}[^-])*-?)-----END [A-Z0-9 ]{1,40}-----"
)
_TOKEN_START = r"e[wy][A-Za-z0-9_-]{10,}\."

# PEM bodies may contain line breaks (raw, escaped in a string literal, or written as markup) and header lines.
_LINE_BREAK = re.compile(r"[\r\n]|\\+[nr]|<[^<>]*>|&#?\w+;")
_ARMOUR_HEADER = re.compile("[A-Za-z]: ")
_BASE64_LINE_CONTENT = re.compile("(?<![+/])[+/]*+[A-Za-z0-9][A-Za-z0-9+/]*")
_DOTTED_TOKEN = re.compile(
    r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{10,}+(?=((?:\.[A-Za-z0-9_-]*+){2,4}))"
)


def find_secrets(
    docs: DataFrame, text: str = "text", *, whole_assignments: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding, in code points.

    Detected by pattern (leftmost matches, non-overlapping within a kind): ``assign``, a value of 12 or more characters
    assigned to a password, secret, token or API key; ``access``, an ``AKIA`` key id of 18 or more characters; ``hex``,
    16 or more lower-case hexadecimal digits. Detected by structure: ``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``openssh_key``, ``encrypted_key``, ``jwt`` and ``jwe``. Findings are sorted by start; on ties,
    pattern kinds come first, in the order listed. Different kinds may overlap. An ``assign`` finding spans the value,
    or with ``whole_assignments`` the whole match, including the name being assigned to.

    Null and empty texts have no findings. Each row is scanned in full, independently and in linear time, so duplicate
    rows are preserved and empty input returns no rows. An existing ``secrets`` column is replaced.
    """
    scan_udf = make_text_udf(
        lambda texts: pa.array(_scan(texts, whole_assignments), _SPANS_TYPE),
        _SPANS_TYPE,
    )
    return with_struct_fields(docs, record(secrets=scan_udf(col(text).cast("string"))))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    placeholder: str = "[REDACTED]",
    spared_kinds: Collection[str] = ("hex",),
) -> DataFrame:
    """Replace the findings of :func:`find_secrets` with ``placeholder``, merging any that overlap.

    Findings in ``spared_kinds`` are not redacted: bare hex strings are mostly long numbers and commit hashes.
    All rows are preserved. Other columns, null texts and texts without secrets are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        secrets = (
            [span for span in spans if span[0] not in spared_kinds]
            for spans in _scan(texts)
        )
        return pa.array(
            (
                _redact_spans(*text_and_spans, placeholder)
                for text_and_spans in zip(texts.to_pylist(), secrets)
            ),
            pa.string(),
        )

    return docs.withColumn(
        text, make_text_udf(redact, pa.string())(col(text).cast("string"))
    )


def _redact_spans(text: str | None, spans: list[Span], placeholder: str) -> str | None:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else text


def _scan(texts: pa.Array, whole_assignments: bool = False) -> list[list[Span]]:
    """Return each text's secret spans, prefiltering with Arrow's regex engine so only matching texts reach Python."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for pattern, finder in (
        (_ASSIGNMENT, partial(_find_assignments, whole=whole_assignments)),
        *_FINDERS,
    ):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row].extend(finder(texts[row].as_py()))
    return [
        list(_drop_nested_spans(sorted(spans, key=lambda span: span[1])))
        for spans in spans_by_row
    ]


def _drop_nested_spans(spans: list[Span]) -> Iterator[Span]:
    """Drop sorted spans nested in another of the same kind, so a key and its PEM block count as one finding."""
    max_end_by_kind: dict[str, int] = {}
    for kind, start, end in spans:
        if end > max_end_by_kind.get(kind, 0):
            max_end_by_kind[kind] = end
            yield kind, start, end


def _find_assignments(text: str, whole: bool) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[1]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span(0 if whole else 1)


def _find_access_keys(text: str) -> Iterator[Span]:
    return (("access", *match.span()) for match in re.finditer(_ACCESS_KEY, text))


def _find_hex_strings(text: str) -> Iterator[Span]:
    return (("hex", *match.span()) for match in re.finditer(_LOWER_HEX, text))


def _find_armoured_keys(text: str) -> Iterator[Span]:
    for match in re.finditer(_ARMOUR, text):
        data = _decode_base64_or_empty("".join(_extract_armoured_base64(match[1])))
        # Legacy PEM encryption hides the key's structure, so check for the cipher header and block alignment instead.
        is_encrypted = (
            "DEK-Info: " in match[1] and len(data) >= 48 and len(data) % 8 == 0
        )
        if kind := "encrypted_key" if is_encrypted else detect_private_key_kind(data):
            yield kind, *match.span()


def _extract_armoured_base64(body: str) -> Iterator[str]:
    """Yield a PEM body's base64 runs, stripping the END line's prefix (e.g. a comment marker) from every line."""
    *lines, prefix = _LINE_BREAK.split(body)
    has_prefix = any(line.startswith(prefix) for line in lines)
    for line in (
        (raw_line.removeprefix(prefix) for raw_line in lines)
        if has_prefix
        else [*lines, prefix]
    ):
        if not _ARMOUR_HEADER.search(line):
            yield from _BASE64_LINE_CONTENT.findall(line)


def _find_base64_keys(text: str) -> Iterator[Span]:
    for match in re.finditer(_BASE64_RUN, text):
        if kind := _detect_secret_kind(_decode_base64_or_empty(match[0])):
            yield kind, *match.span()


def _find_line_wrapped_keys(text: str) -> Iterator[Span]:
    """Find line-wrapped keys without PEM armour, as in YAML or email. Unrelated text may follow a full last line."""
    for match in re.finditer(f"(?<![A-Za-z0-9+/]){_BASE64_LINES}", text):
        lines = match[0].split()
        without_last_line = match[0].rstrip().removesuffix(lines[-1])
        for candidate in (match[0].rstrip(), without_last_line.rstrip()):
            if "\n" in candidate and (
                kind := _detect_secret_kind(
                    _decode_base64_or_empty("".join(candidate.split()))
                )
            ):
                yield kind, match.start(), match.start() + len(candidate)
                break


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in re.finditer(_HEX_RUN, text):
        if len(match[0]) % 2 == 0 and (
            kind := _detect_secret_kind(bytes.fromhex(match[0]))
        ):
            yield kind, *match.span()


def _find_tokens(text: str) -> Iterator[Span]:
    for match in _DOTTED_TOKEN.finditer(text):
        parts = (match[0] + match[1]).split(".")
        for token in dict.fromkeys((".".join(parts), ".".join(parts[:3]))):
            if kind := detect_token_kind(token):
                yield kind, match.start(), match.start() + len(token)


def _decode_base64_or_empty(encoded: str) -> bytes:
    try:
        return from_base64(encoded)
    except ValueError:
        return b""


def _detect_secret_kind(data: bytes) -> str | None:
    """Return the key kind of ``data`` or, if it is ASCII text, the kind of the first key or token found in it.

    Key files are often re-encoded as a whole, so layers are decoded recursively. Each is shorter, so this terminates.
    """
    kind = detect_private_key_kind(data)
    if kind or not data.isascii():
        return kind
    nested_spans = (
        finder(data.decode())
        for finder in (
            _find_armoured_keys,
            _find_tokens,
            _find_base64_keys,
            _find_line_wrapped_keys,
            _find_hex_keys,
        )
    )
    return next((span[0] for spans in nested_spans for span in spans), None)


_FINDERS = (
    (_ACCESS_KEY, _find_access_keys),
    (_LOWER_HEX, _find_hex_strings),
    (_ARMOUR, _find_armoured_keys),
    (_BASE64_RUN, _find_base64_keys),
    (_BASE64_LINES, _find_line_wrapped_keys),
    (_HEX_RUN, _find_hex_keys),
    (_TOKEN_START, _find_tokens),
)
