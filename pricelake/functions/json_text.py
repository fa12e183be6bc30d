"""Lossless parsing of loosely typed JSON with Spark's built-in parser.

For a string field, `from_json` accepts any JSON value but loses its type: `0` and `"0"` parse identically,
`1.50` becomes `1.5`, and a null looks like a missing field. The feed's rules depend on all three distinctions,
so a document is marked first: numbers and nulls become strings prefixed with MARKER, as do the few
strings that could be mistaken for another type. `json_type` and `json_value` then recover the type and the
original text of any value parsed from it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
    xxhash64,
)

from pricelake.functions.evaluation import let

# A Unicode noncharacter, which the standard reserves for internal uses like this one.
MARKER = chr(0xFDD0)
_MARKED_NULL = f"{MARKER}null"

_SPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_BARE_LITERAL = r"null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_AMBIGUOUS_STRING_PREFIX = rf'[\[{{{MARKER}]|true"|false"|\\u(?i:005b|007b|fdd0)'
_VALUE_TO_MARK = rf'(?:({_BARE_LITERAL})(?={_SPACE}[,\]}}])|"(?={_AMBIGUOUS_STRING_PREFIX})({_STRING_BODY})")'
_MARKED_VALUE = f'$1"{MARKER}$2$3"'

# Consumes all text since the previous match (\G), treating strings as whole tokens so nothing matches inside one.
_AFTER_WHOLE_TOKENS = rf'\G((?:[^"0-9n-]++|"(?!{_AMBIGUOUS_STRING_PREFIX}){_STRING_BODY}"|-(?![0-9])|n(?!ull))*+)'
# Matches one delimiter. Most precede an ordinary string and are skipped before anything is captured.
_AFTER_DELIMITER = rf'[:,\[{{](?!"[A-Z0-9])(?<=(.)){_SPACE}'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def mark_json(document: Column) -> Column:
    """Add type markers to a JSON document without changing whether it is valid."""
    return regexp_replace(document, _AFTER_WHOLE_TOKENS + _VALUE_TO_MARK, _MARKED_VALUE)


def mark_json_fast(document: Column) -> Column:
    """Add type markers to a JSON document without tracking string boundaries, which is several times faster.

    Text such as `: 1,` inside a string is marked too, which makes the document invalid. The result either
    parses identically to that of `mark_json` or fails to parse, in which case fall back to `mark_json`.
    """
    return regexp_replace(document, _AFTER_DELIMITER + _VALUE_TO_MARK, _MARKED_VALUE)


def parse_object(document: Column, fields_ddl: str) -> Column:
    """Parse the fields in `fields_ddl` from a document, or return null unless it is exactly one JSON object.

    The parser ignores trailing content after the first value, so a sentinel is appended to the document
    and must be parsed at the expected position.
    """
    sentinel = xxhash64(document).cast("string")
    wrapped = concat(
        lit('{"items":['), document, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _seal string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        items = result["items"]
        is_valid = (
            result["corrupt"].isNull()
            & (size(items) == 2)
            & (get(items, 1)["_seal"] == sentinel)
        )
        return when(is_valid, get(items, 0))

    return let(parsed, extract_single_object)


def json_type(value: Column) -> Column:
    """Return the JSON type of a value from a marked document.

    The type is one of `null`, `number`, `boolean`, `array`, `object`, `string` or `absent`.
    """
    marked_type = (
        when(value == _MARKED_NULL, "null")
        .when(value.rlike(r"\A.[0-9-]"), "number")
        .otherwise("string")
    )
    return (
        when(value.isNull(), "absent")
        .when(value.startswith(MARKER), marked_type)
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("string")
    )


def json_value(col_name: str) -> Column:
    """Return a value from a marked document without markers: null, a string's content, or any other value's JSON."""
    nested_marker_pattern = rf'(?<!\\)"{MARKER}({_BARE_LITERAL})"|(?<=[^\\]"){MARKER}'
    return expr(f"""case when not contains({col_name}, '{MARKER}') then {col_name}
        when {col_name} = '{_MARKED_NULL}' then null
        when startswith({col_name}, '{MARKER}') then substr({col_name}, 2)
        when left({col_name}, 1) in ('[', '{{') then regexp_replace({col_name}, r'{nested_marker_pattern}', '$1')
        else {col_name} end""")


def json_source(col_name: str) -> Column:
    """Serialize a value from a marked document back to equivalent JSON text."""
    text = json_value(col_name)
    quoted = regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")
    return when(json_type(col(col_name)).isin("string", "null"), quoted).otherwise(text)


def is_number_zero(col_name: str) -> Column:
    """Return whether a value from a marked document is an unquoted number equal to zero."""
    return expr(
        rf"startswith({col_name}, '{MARKER}') and {col_name} rlike r'\A.-?0(?:\.0++)?(?:[eE]|\z)'"
    )
