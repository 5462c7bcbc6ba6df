"""SQL expressions for parsing CSV lines into typed values and serializing them back.

Spark's casts are more permissive than the delivery format (they accept `1e3` or `2026-1-5`), so
text is validated against a per-type pattern before it is cast.
"""

from registrum.functions.literals import literal_sql
from registrum.model.declarations import (
    DATE,
    BOOLEAN,
    ID,
    MONEY,
    SMALL,
    TEXT,
    TIMESTAMP,
)

# Case-insensitive tokens that are parsed as null and true in a delivery.
NULL_WORDS = ("null", "none", "nan")
TRUE_WORDS = ("true", "t", "1", "yes", "y")

# The characters with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_INTEGER = r"[+-]?[0-9]+(\.0+)?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMS = {
    ID: _INTEGER,
    SMALL: _INTEGER,
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
    DATE: _DAY,
    TIMESTAMP: _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Maximum length of a quoted field in code points. Anything longer is treated as a stray quote.
MAX_QUOTED_CHARS = 131_072

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'("{_INSIDE}"|[^,]*+),'
_SOUND_FIELD = rf'(?:"{_INSIDE}"|(?!")[^,]*+)'
_SOUND_RECORD = rf"(?:{_SOUND_FIELD},)*+{_SOUND_FIELD}"
_ENDS_IN_QUOTES = rf'(?:{_SOUND_FIELD},)*+"({_INSIDE})'
_ENCLOSED = rf'(?:\A|,)"({_INSIDE})'


def _matches_sql(text: str, pattern: str) -> str:
    anchored_pattern = literal_sql(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def _matches_any_word_sql(text: str, words: tuple[str, ...]) -> str:
    return _matches_sql(text, f"(?i:{'|'.join(words)})")


def split_fields_sql(line: str) -> str:
    """Split a line into fields, keeping their quotes. An unclosed quote is treated as text."""
    quote_aware_split = (
        f"regexp_extract_all({line} || ',', {literal_sql(_FIELD_AND_COMMA)}, 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def ends_in_quotes_sql(line: str) -> str:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    return f"""(contains({line}, '"') AND {_matches_sql(line, _ENDS_IN_QUOTES)})"""


def quoting_error_sql(record: str) -> str:
    """Return the quoting error of a complete record, or null if its quoting is valid."""
    return f"""(CASE
        WHEN NOT contains({record}, '"') THEN NULL
        WHEN NOT {_matches_sql(record, _SOUND_RECORD)}
            THEN IF({ends_in_quotes_sql(record)}, 'unclosed_quote', 'text_after_quote')
        WHEN {_exceeds_max_length_sql(record)} THEN 'overlong_field'
    END)"""


def open_field_length_sql(line: str) -> str:
    """Count the code points in a line's unclosed field; null if none is open or any is too long."""
    field = f"regexp_extract({line}, {literal_sql(_ENDS_IN_QUOTES)}, 1)"
    return f"IF({ends_in_quotes_sql(line)} AND NOT {_exceeds_max_length_sql(line)}, length({field}), NULL)"


def length_before_closing_quote_sql(line: str) -> str:
    """Count the code points before the first unescaped quote, or in the whole line if none."""
    content = f"regexp_extract({line}, {literal_sql(_INSIDE)}, 0)"
    return f"""length(IF(contains({line}, '"'), {content}, {line}))"""


def _exceeds_max_length_sql(record: str) -> str:
    quoted_fields = f"regexp_extract_all({record}, {literal_sql(_ENCLOSED)}, 1)"
    too_long = f"exists({quoted_fields}, field -> length(field) > {MAX_QUOTED_CHARS})"
    return f"(octet_length({record}) > {MAX_QUOTED_CHARS} AND {too_long})"


def unquote_sql(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unescaped}, {field})"""


def trim_sql(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal_sql(WHITE_SPACE)})"


def trimmed_fields_sql(line: str) -> str:
    """Split a line into unquoted, trimmed fields."""
    return f"transform({split_fields_sql(line)}, field -> {trim_sql(unquote_sql('field'))})"


def null_if_blank_sql(trimmed: str) -> str:
    """Convert already trimmed text to null if it is empty or a null token."""
    is_short = f"octet_length({trimmed}) <= {max(map(len, NULL_WORDS))}"
    return f"IF({is_short} AND {_matches_any_word_sql(trimmed, ('', *NULL_WORDS))}, NULL, {trimmed})"


def try_cast_sql(text: str, sql_type: str, max_length: str = "NULL") -> str:
    """Cast cleaned text to its declared type, or to null if it is malformed or too large."""
    if sql_type == BOOLEAN:
        return _matches_any_word_sql(text, TRUE_WORDS)
    if sql_type == TEXT:
        return f"IF(length({text}) > {max_length}, NULL, {text})"
    cast_input = f"substring_index({text}, '.', 1)" if sql_type in (ID, SMALL) else text
    return f"IF({_matches_sql(text, _FORMS[sql_type])}, try_cast({cast_input} AS {sql_type}), NULL)"


def cast_error_sql(text: str, sql_type: str) -> str:
    """Classify a failed cast as 'malformed' (including invalid dates) or 'too_large'."""
    if sql_type in (ID, SMALL, MONEY):
        return f"IF({_matches_sql(text, _FORMS[sql_type])}, 'too_large', 'malformed')"
    return "'too_large'" if sql_type == TEXT else "'malformed'"


def format_value_sql(value: str, sql_type: str) -> str:
    """Format a typed value as CSV field text. Timestamps are truncated to whole seconds."""
    templates = {
        BOOLEAN: "initcap(string({}))",
        TIMESTAMP: "substring_index(string({}), '.', 1)",
    }
    return templates.get(sql_type, "string({})").format(value)


def quote_sql(text: str) -> str:
    """Quote and escape text if it is empty or contains a comma, a quote or a line break."""
    is_plain = _matches_sql(text, r'[^,"\r\n]++')
    return f"""IF({is_plain}, {text}, '"' || replace({text}, '"', '""') || '"')"""
