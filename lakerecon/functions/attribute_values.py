"""Convert an attribute's ``value``, which can be any JSON type, to a tag value string.

Reading values as strings ensures that a value never causes its page to fail parsing. However, Spark
then returns ``true`` for both ``true`` and ``"true"``, and ``"Infinity"`` for ``1e999``. To
preserve the original types, markers are added to the body before parsing and stripped from each
value afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakerecon.functions.documents import let

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches the key "value", with any escaping, through the opening quote of its string value.
# A ' marker is inserted after the match.
_STRING_VALUE = (
    r'"(?:v|\\u0076)(?:a|\\u0061)(?:l|\\u006[cC])(?:u|\\u0075)(?:e|\\u0065)"\s*+:\s*+"'
)

# Numbers that may be out of range for a double are boxed in a wrapper that cannot otherwise occur
# in a marked body and is not a valid value for any declared field.
_LONG_EXPONENT = r"[eE][+-]?0*+[1-9][0-9]{2,}+(?=[\s,\]}])"
_EXTREME_NUMBER = rf"(?<=[\s,:\[])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?{_LONG_EXPONENT}"
_UP_TO_EXTREME_NUMBER = (
    rf'\G((?:{_STRING}|(?!{_EXTREME_NUMBER})[^"])*+)({_EXTREME_NUMBER})'
)
_BOXED_NUMBER_REPLACEMENT = '$1[[{"value":"$2"}]]'
_BOXED_NUMBER = r'\[\[\{"value":"([-0-9][^"]*)"\}\]\]'

_TOKEN = rf'{_STRING}:?|[\[\]{{}},]|[^"\[\]{{}},]++'


def mark_values(body: Column | str) -> Column:
    """Add the type markers that ``extract_attribute_text`` needs. Valid JSON remains valid."""
    marked = F.regexp_replace(body, _STRING_VALUE, "$0'")
    boxed = F.regexp_replace(marked, _UP_TO_EXTREME_NUMBER, _BOXED_NUMBER_REPLACEMENT)
    return F.when(F.rlike(body, F.lit(_LONG_EXPONENT)), boxed).otherwise(marked)


def extract_attribute_text(marked: Column) -> Column:
    """Convert a ``value`` read as a string from a marked body to a tag value, preserving nulls."""

    def format_value(text: Column) -> Column:
        return (
            F.when(
                text.isin("true", "false"),
                F.when(text == "true", "True").otherwise("False"),
            )
            .when(text.rlike(r"\A-?[0-9]+\z"), text)
            .when(text.rlike(r"\A[\[{]"), let(_tokenize(text, _TOKEN), _to_sorted_json))
            .otherwise(
                _format_shortest_decimal(F.btrim(text, F.lit('"')).try_cast("double"))
            )
        )

    unboxed = F.regexp_replace(marked, _BOXED_NUMBER, "$1")
    unmarked = F.replace(unboxed, F.lit('"value":"\''), F.lit('"value":"'))
    return F.when(marked.startswith("'"), F.substr(marked, F.lit(2))).otherwise(
        let(unmarked, format_value)
    )


def _tokenize(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _to_sorted_json(tokens: Column) -> Column:
    """Serialize tokens as compact JSON with object keys sorted by code point.

    Parsing to a variant sorts keys, but it also rounds numbers, rejects duplicate keys and compares
    UTF-16 code units. To avoid this, only placeholders are parsed: each value is replaced by its
    token index, and each key by its hex-encoded bytes and token index.
    """

    def to_placeholder(token: Column, index: Column) -> Column:
        hex_key = F.hex(F.try_parse_json(F.btrim(token, F.lit(":"))).cast("string"))
        return (
            F.when(token.isin(*"[]{},"), token)
            .when(token.endswith(":"), F.format_string('"%s %010d":', hex_key, index))
            .otherwise(index.cast("string"))
        )

    def restore_token(placeholder: Column) -> Column:
        token = F.coalesce(F.get(tokens, placeholder.try_cast("int")), placeholder)
        # Spark's JSON reader escapes characters above U+FFFF, so unescape them here.
        json_string = F.to_json(F.try_parse_json(F.btrim(token, F.lit(":"))))
        unescaped = F.concat_ws("", json_string, F.when(token.endswith(":"), ":"))
        return F.when(token.contains("\\u"), unescaped).otherwise(token)

    sorted_json = F.to_json(
        F.try_parse_json(F.array_join(F.transform(tokens, to_placeholder), ""))
    )
    placeholders = _tokenize(sorted_json, r'[\[\]{},]|(?<![0-9A-F"])[0-9]++')
    return F.array_join(F.transform(placeholders, restore_token), "")


def _format_shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``72.5`` or ``2.5E7``.

    Before Java 19, casting to string adds extra digits to some large numbers
    (``1.9999999999999998E23`` for ``2e23``), so each precision is tried in turn for numbers in
    scientific notation.
    """
    candidates = F.array(
        *[F.format_string(f"%.{places}E", number) for places in range(1, 17)]
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.cast("double") == number), 0
    )
    default_text = number.cast("string")
    normalized = F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return F.when(default_text.contains("E"), normalized).otherwise(default_text)
