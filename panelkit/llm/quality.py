"""Filter documents with heuristic quality rules, recording failures in a ledger of bitmasks.

Texts are scanned once: :func:`build_ledger` records each document's metrics and one bit per failed rule.
A :class:`Policy` is just a mask over those bits, so applying another policy version or measuring each rule's
impact never rescans the text. This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelkit.llm.frames import (
    literal_array,
    record,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"


def _make_percent_rule(part: str, percent: int, whole: str) -> Callable[[], Column]:
    return lambda: 100 * col(part) > percent * col(whole)


# Failure condition of each rule. A rule's index is its bit position in persisted ledgers, so only append new rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 50,
    "repeated_phrases": _make_percent_rule("n_repeat_words", 50, "n_words"),
    "symbol_heavy": _make_percent_rule("n_symbols", 25, "n_words"),
    "duplicate_lines": _make_percent_rule("n_dup_lines", 50, "n_lines"),
    "short_words": lambda: col("word_chars") < 2 * col("n_words"),
    "long_words": lambda: col("word_chars") > 20 * col("n_words"),
    "few_letters": lambda: 2 * col("n_letters") < col("word_chars"),
    "shouting": _make_percent_rule("n_capitals", 60, "n_letters"),
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(
                f"unknown quality rules {sorted(unknown)}; there are {list(RULES)}"
            )

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate matching ledger rows that fail any of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "duplicate_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
    ),
)


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append each document's metrics and ``failure_bits``, a bitmask of the rules it fails.

    Words are separated by ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_letters``, ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier
    line) and ``n_repeat_words`` (words in a trigram that occurs more than once in the text).

    Null text is treated as empty and fails ``too_few_words``. Rows are processed independently and without
    truncation, in O(n log n) and with no shuffle, so duplicates are preserved and empty input returns an empty
    ledger. Existing columns with the same names as the output columns are replaced.
    """
    body = text_or_empty(text)
    words_col, lines_col, trigrams_col = (
        unique_column_name(docs, name) for name in ("words", "lines", "phrases")
    )
    split_exprs = {
        words_col: regexp_extract_all(body, lit(WORD), 0),
        lines_col: F.filter(split(body, "\n"), lambda line: line.rlike(WORD)),
    }
    tokenized = with_struct_fields(docs, record(**split_exprs))
    tokenized = with_struct_fields(
        tokenized, record(**{trigrams_col: _hash_trigrams(col(words_col))})
    )
    tokenized = with_struct_fields(
        tokenized,
        record(
            **{trigrams_col: _find_candidate_repeats(col(trigrams_col), col(words_col))}
        ),
    )

    def count_matching_chars(pattern: str) -> Column:
        return length(body) - length(regexp_replace(body, pattern, ""))

    metrics = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeats(col(trigrams_col)),
        "n_lines": size(lines_col),
        "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
    }
    docs_with_metrics = with_struct_fields(
        tokenized,
        record(**{name: value.cast("long") for name, value in metrics.items()}),
    )
    bits = (
        when(fails_rule(), RULE_BITS[name]).otherwise(0).cast("long")
        for name, fails_rule in RULES.items()
    )
    return docs_with_metrics.drop(words_col, lines_col, trigrams_col).withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def store_ledger(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ledger, with document ids but no text, to a new Parquet table and read it back."""
    ledger = build_ledger(docs.select(doc_id, text), text).drop(text)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` to each ledger row."""
    failed_rules = (
        when(col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, lit(name))
        for name in policy.rules
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": ~policy.rejects(),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def drop_low_quality(
    docs: DataFrame,
    policy: Policy = PROSE_POLICY,
    text: str = "text",
    *,
    ledger_path: str | None = None,
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged.

    If ``ledger_path`` is set, the ledger is first written there as a new Parquet table, with each source record in
    the ``row`` struct. :func:`ablate` then reads only the failure bits, and :func:`filter_by_policy` can apply another
    policy without a join.
    """
    ledger = build_ledger(
        docs.select(struct("*").alias("row"), col(text).alias("text"))
    ).drop("text")
    if ledger_path is not None:
        ledger.write.parquet(ledger_path)
        ledger = docs.sparkSession.read.schema(ledger.schema).parquet(ledger_path)
    return filter_by_policy(ledger, policy)


def filter_by_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the source rows that pass ``policy`` from a ledger written by :func:`drop_low_quality`."""
    return ledger.filter(~policy.rejects()).select("row.*")


def ablate(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """Report the effect of toggling each rule in each policy. An empty ledger returns no rows.

    ``n_failed`` counts the documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_kept_if_switched`` counts those that would pass with the rule removed, or added if it isn't currently
    ``enforced``. The ledger is pre-aggregated to one count per distinct bitmask.
    """
    cases = [
        {"policy": policy.version, "rule": name, "mask": policy.mask, "bit": bit}
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]
    bits = col("failure_bits")
    mask = col("mask")
    bit = col("bit")

    def count_docs(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        ledger.groupBy("failure_bits")
        .count()
        .select(
            "*",
            inline(
                literal_array(
                    cases, "struct<policy: string, rule: string, mask: long, bit: long>"
                )
            ),
        )
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced"))
        .agg(
            count_docs(bits.bitwiseAND(bit) != 0).alias("n_failed"),
            count_docs(bits.bitwiseAND(mask) == 0).alias("n_kept"),
            count_docs(bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0).alias(
                "n_kept_if_switched"
            ),
        )
    )


def _hash_trigrams(words: Column) -> Column:
    """Pack each word trigram's hash and position into a long, and sort them. Longs sort much faster than strings."""

    def pack_trigram(word: Column, position: Column) -> Column:
        return (
            shiftleft(
                xxhash64(word, get(words, position + 1), get(words, position + 2)), 32
            )
            + position
        )

    return sort_array(
        F.slice(transform(words, pack_trigram), 1, greatest(size(words) - 2, lit(0)))
    )


def _find_candidate_repeats(packed_trigrams: Column, words: Column) -> Column:
    """Return the text and position of each trigram with a non-unique hash, sorted so duplicates are adjacent."""

    def has_duplicate_hash(trigram: Column, index: Column) -> Column:
        return shiftright(trigram, 32).isin(
            *(
                shiftright(get(packed_trigrams, index + offset), 32)
                for offset in (-1, 1)
            )
        )

    def unpack_trigram(trigram: Column) -> Column:
        position = trigram.bitwiseAND(2**32 - 1).cast("int")
        return record(
            wording=concat_ws(
                " ", *(get(words, position + offset) for offset in range(3))
            ),
            place=position,
        )

    return sort_array(
        transform(F.filter(packed_trigrams, has_duplicate_hash), unpack_trigram)
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    """Count the distinct word positions covered by duplicates in the sorted ``trigrams`` array."""

    def equals_previous(index: Column) -> Column:
        return get(trigrams, index)["wording"] == get(trigrams, index - 1)["wording"]

    def get_pair_positions(index: Column) -> Column:
        return array(get(trigrams, index - 1)["place"], get(trigrams, index)["place"])

    duplicate_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    starts = array_distinct(flatten(transform(duplicate_indices, get_pair_positions)))
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(trigrams) > 1, size(array_distinct(covered_positions))).otherwise(
        0
    )
