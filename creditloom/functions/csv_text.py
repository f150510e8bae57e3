"""SQL expressions for parsing CSV text stored in a column.

``from_csv`` requires one schema for all rows, but each uploaded file has its own header.
The regexes use possessive quantifiers, so matching runs in linear time without growing the stack.
"""

from creditloom.functions.sql import literal, literals

# Strings treated as null in CSV input.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = literal(rf',(?:"({_QUOTED_CONTENT_PATTERN})")?+([^,]*+)')
_CLOSED_FIELDS_PATTERN = literal(
    rf'\A(?:,(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+)*+\z'
)
_BOM_PATTERN = literal(r"\A\x{FEFF}")
_LINE_END_PATTERN = literal(r"\r?\n")
_DECIMAL_PATTERN = literal(r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z")
_INTEGER_PATTERN = literal(r"\A[+-]?+\d++\z")


def split_lines(text: str) -> str:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    return f"array_remove(split(regexp_replace({text}, {_BOM_PATTERN}, ''), {_LINE_END_PATTERN}), '')"


def split_fields(line: str) -> str:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes.

    A single regex replacement strips the quotes and prefixes each field with a line feed, which
    cannot occur within a line. This supports codegen; a per-field lambda would be interpreted.
    """
    newline_delimited = f"regexp_replace(concat(',', {line}), {_FIELD_PATTERN}, concat(chr(10), '$1$2'))"
    return f"""split(substr(replace({newline_delimited}, '""', '"'), 2), chr(10))"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line contains an unterminated quoted field."""
    return f"""(contains({line}, '"') AND concat(',', {line}) NOT RLIKE {_CLOSED_FIELDS_PATTERN})"""


def is_present(field: str) -> str:
    """Check that the field is not a null token."""
    return f"(NOT array_contains(array({literals(NULL_TOKENS)}), {field}))"


def value_or_null(field: str) -> str:
    """Return the field's text, or null if it is a null token."""
    return f"IF({is_present(field)}, {field}, NULL)"


def is_decimal(field: str) -> str:
    """Check that the field is strictly a decimal number; a cast would also accept ' 1' or '1d'."""
    return f"({field} RLIKE {_DECIMAL_PATTERN})"


def is_bigint(field: str) -> str:
    """Check that the field is strictly an integer within the signed 64-bit range."""
    return f"({field} RLIKE {_INTEGER_PATTERN} AND try_cast({field} AS BIGINT) IS NOT NULL)"
