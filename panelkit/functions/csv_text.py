"""Expressions that decode a CSV file stored in a single value and split it into records and fields.

The patterns use possessive quantifiers, so they run in linear time and constant stack space on any file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from panelkit.vocabulary import MISSING_TOKENS

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A record must fit in a task's memory. A file with a much longer record (e.g. from two stray quotes) is
# rejected and reported by name.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = rf"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_VALID_CSV_FILE = rf"^{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def is_utf8(content: Column) -> Column:
    """Check whether the entire file content is valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def starts_with_bom(content: Column) -> Column:
    """Check whether the file content starts with the UTF-8 byte order mark (BOM)."""
    return content.cast("string").startswith(BYTE_ORDER_MARK)


def decode_text(content: Column) -> Column:
    """Decode a file as UTF-8, stripping one leading BOM. Fall back to Latin-1 if any of it is invalid UTF-8."""
    return (
        when(~is_utf8(content), decode(content, LATIN_1))
        .when(starts_with_bom(content), substr(content, lit(4)).cast("string"))
        .otherwise(content.cast("string"))
    )


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quote opens or closes a field, or is escaped by doubling inside a quoted field."""
    return ~text.contains('"') | text.rlike(_VALID_CSV_FILE)


def split_records(text: Column) -> Column:
    """Split validly quoted CSV text into records on LF or CRLF outside quotes, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a validly quoted record into fields and remove their enclosing quotes."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    """Replace an empty field or a missing-value token such as ``N/A`` with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
