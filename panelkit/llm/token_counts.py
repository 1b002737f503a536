"""Compute exact token counts for documents without running BPE on most of their words.

A BPE tokenizer splits text into pre-tokens and merges each one independently. Vocabulary membership doesn't guarantee
that a string merges into a single token, so every vocabulary string is encoded once, before the job, to verify it.
During the job, verified pre-tokens count as one token each, and BPE runs only on the rest.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import filterfalse, groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from panelkit.errors import InputError
from panelkit.llm.batches import make_text_udf
from panelkit.llm.frames import record, text_or_empty, with_struct_fields
from panelkit.llm.vocabularies import read_tokenizer_file

# The split pattern built into the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The split pattern of tokenizers that drop whitespace. As above, the start of whitespace is a pre-token boundary.
_WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Texts are split at those boundaries into segments of about this many characters. Short segments isolate characters
# that must fall back to the tokenizer library.
_STRETCH, _SHORT_STRETCH = (
    re.compile(rf"(?s).{{1,{chars}}}.*?(?:(?<=[^\s\u180e])(?=[ \t\r\n])|\Z)")
    for chars in (1 << 16, 64)
)

# Characters that Python and the tokenizer library classify, compose and lowercase identically in any Unicode version:
# ASCII except its four separators, Latin, Cyrillic, punctuation, the euro sign, kana, Han and pictographs.
FAST_PATH_CHARACTERS = (
    "\x00-\x1b\x20-\u024f\u0400-\u045f\u2010-\u2027\u20ac\u3001\u3002\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5"
    "\U0001f300-\U0001f64f"
)
_NON_FAST_PATH_PATTERN = re.compile(f"[^{FAST_PATH_CHARACTERS}]")

# A byte-level vocabulary maps non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Each task caches token counts until the cached pre-tokens total this many characters (about 70 MB).
_MAX_CACHED_CHARS = 5_000_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, text: str = "text", limit: int = 2048
) -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, which is true if ``n_tokens`` exceeds ``limit``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. The count matches its ``encode`` without
    added special tokens, truncation or padding; a special token's string inside a text counts as one token.

    Null text is treated as empty and has no tokens. Each row is counted in full and independently, so duplicate rows
    are preserved and empty input returns no rows. Existing columns with the output names are overwritten.
    """
    counter = TokenCounter(read_tokenizer_definition(tokenizer_file))
    count_udf = make_text_udf(
        lambda texts: pa.array(map(counter.count, texts.to_pylist()), pa.int64()),
        pa.int64(),
    )
    body = text_or_empty(text)
    counts_df = with_struct_fields(
        docs, record(n_bytes=octet_length(body).cast("long"), n_tokens=count_udf(body))
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def read_tokenizer_definition(tokenizer_file: str) -> dict:
    """Parse a tokenizer's JSON file. Raise ``InputError`` unless its token counts can be summed over pre-tokens."""
    definition = json.loads(read_tokenizer_file(tokenizer_file))
    model = definition["model"]
    splitters = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or [step["type"] for step in splitters[-1:]] != ["ByteLevel"]
    ):
        raise InputError(
            f"{tokenizer_file} isn't a byte-level BPE tokenizer without dropout"
        )
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in definition["added_tokens"] for option in options):
        raise InputError(
            f"{tokenizer_file} has added tokens that depend on the text around them"
        )
    return definition


class TokenCounter:
    """Counts tokens, caching pre-token counts across texts."""

    def __init__(self, definition: dict) -> None:
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        self._whole = find_single_token_strings(self._tokenizer)
        self._merged: dict[str, int] = {}
        self._merged_chars = 0
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._normalizers = [
            _python_normalizer(step)
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
        ]
        self._splitter = _python_splitter(
            _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
        )
        is_known_pattern = self._splitter is not None and self._splitter.pattern in (
            _BYTE_LEVEL_SPLIT,
            _WORD_SPLIT,
        )
        self._can_cut = is_known_pattern and all(self._normalizers)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        parts = self._added.split(text)
        total = len(parts) - 1
        segments = (
            segment for part in filter(None, parts) for segment in self._stretches(part)
        )
        for pre_tokens in map(self._pre_tokens, segments):
            to_merge = list(filterfalse(self._whole.__contains__, pre_tokens))
            total += len(pre_tokens) - len(to_merge) + self._count_merged(to_merge)
        return total

    def _stretches(self, text: str) -> Iterator[str]:
        """Split text at pre-token boundaries, so a rare character sends only nearby words to the slow path."""
        for segment in (
            (match[0] for match in _STRETCH.finditer(text)) if self._can_cut else [text]
        ):
            if self._can_cut and not _is_fast_path_text(segment):
                yield from (
                    "".join(group)
                    for _, group in groupby(
                        _SHORT_STRETCH.findall(segment), _is_fast_path_text
                    )
                )
            else:
                yield segment

    def _count_merged(self, pre_tokens: list[str]) -> int:
        """Return the total token count of the pre-tokens, running BPE only on cache misses."""
        if self._merged_chars > _MAX_CACHED_CHARS:
            self._merged, self._merged_chars = {}, 0
        tokenize = self._tokenizer.model.tokenize
        for pre_token in set(pre_tokens).difference(self._merged):
            self._merged[pre_token] = len(tokenize(_encode_byte_level(pre_token)))
            self._merged_chars += len(pre_token)
        return sum(map(self._merged.__getitem__, pre_tokens))

    def _pre_tokens(self, text: str) -> list[str]:
        """Pre-tokenize in Python when it is known to match the library, whose offset tracking is much slower."""
        if self._splitter and all(self._normalizers) and _is_fast_path_text(text):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._splitter.findall(text)
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            _decode_byte_level(encoded)
            for encoded, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that, as pre-tokens, merge into exactly one token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    strings = {
        _decode_byte_level(token.removesuffix(suffix))
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        text for text in strings if len(model.tokenize(_encode_byte_level(text))) == 1
    )


def _is_fast_path_text(text: str) -> bool:
    return not _NON_FAST_PATH_PATTERN.search(text)


def _encode_byte_level(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _decode_byte_level(encoded: str) -> str:
    return (
        encoded.translate(_UNICODE_TO_BYTE)
        .encode("latin-1", "replace")
        .decode(errors="replace")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _python_normalizer(step: dict) -> Callable[[str], str] | None:
    """Return the Python equivalent of a normalizer step for fast-path characters, or None if unsupported."""
    if step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        return partial(re.compile(r"\s(?:\s+|(?<! ))").sub, " ")
    return {"NFC": partial(unicodedata.normalize, "NFC"), "Lowercase": str.lower}.get(
        step["type"]
    )


def _python_splitter(steps: list[dict]) -> "regex.Pattern | None":
    """Return a regex whose matches are the pre-tokens, or None if the steps are unsupported."""
    *preceding_steps, byte_level = steps
    if byte_level["add_prefix_space"]:
        return None
    match preceding_steps, byte_level.get("use_regex", True):
        case [], True:
            return regex.compile(_BYTE_LEVEL_SPLIT)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            }
        ], False:
            splitter = regex.compile(pattern)
            return None if splitter.groups else splitter
    return None
