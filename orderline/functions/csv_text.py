"""Column expressions for parsing the CSV text of an export."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

from orderline.functions.text import normalize_heading

EXPORT_ENCODING = "ISO-8859-1"

# A field is quoted only if it has quotes at both ends, so a stray quote corrupts only its own
# record. Possessive quantifiers prevent stack overflows on long fields.
_QUOTED_FIELD = r'(?<![^,\n])"(?>[^"]+|"")*+"(?=,|\r?\n|\z)'
_FIELD = f"{_QUOTED_FIELD}|[^,]*"
_NON_BLANK_LINE_START = r"(?<![^\n])(?![ \t\r]*+(?:\n|\z))"
_RECORD = rf'{_NON_BLANK_LINE_START}(?>[^"\r\n]+|{_QUOTED_FIELD}|"|\r(?!\n))++'

# Quotes in a quoted field are escaped by doubling, so only an odd-length run can open or close it.
_ESCAPED_CONTENT = '(?>[^"]+|"")*+'


def decode_export(content: Column | str) -> Column:
    """Decode the binary content of an export to a string."""
    return decode(content, EXPORT_ENCODING)


def records(text: Column) -> Column:
    """Extract the non-blank CSV records from text that starts at a record boundary."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first non-blank CSV record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
        return when(is_quoted, unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def parse_header_names(header: Column) -> Column:
    """Return the normalized column names in a header, or an empty array if the header is null."""
    names = transform(split_fields(header), normalize_heading)
    return coalesce(names, array().cast("array<string>"))


def is_blank(line: Column) -> Column:
    """Check whether a line is blank. Blank lines are skipped outside quoted fields."""
    return ~line.rlike(r"[^ \t\r]")


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line has an unescaped quote that could open or close a quoted field."""
    return line.rlike(rf'\A{_ESCAPED_CONTENT}"')


def may_close_field(line: Column) -> Column:
    """Check whether a line could close a multiline quoted field."""
    return line.rlike(rf'\A{_ESCAPED_CONTENT}"(?:,|\r?\z)')


def may_leave_field_open(line: Column) -> Column:
    """Check whether a line could open a multiline quoted field."""
    return line.rlike(rf'"(?<![^,]"){_ESCAPED_CONTENT}\z')
