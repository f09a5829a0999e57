"""Strict parsing of untrusted JSON with Spark's built-in ``from_json``.

Documents are parsed one level at a time into string arrays, so a malformed element does not affect
the others. Used this way, ``from_json`` cannot distinguish ``"5"`` from ``5`` and ignores trailing
content. Two safeguards address this:

* every JSON string is prefixed with a marker, so it cannot be mistaken for a number or an array;
* a sentinel is appended to the document and must be parsed as the very next value. It has no
  marker, so a document cannot spoof it.

An *element* is the text of one array entry in this marked form.

The parser also rejects a whole document if one number, string or nesting depth exceeds its limits.
Such documents are retried with those values sanitized.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.arrays import cumulative_sum

_STRING_MARKER = "s"
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Matches text with no unquoted +INF, -INF or +Infinity, which the parser would otherwise accept.
_STANDARD_INFINITIES = rf'\A(?:[^"+I]++|"{_STRING_TAIL}|\+(?!I)|I(?!NF))*+\z'

# Safely below the parser's limits on number length, nesting depth and field name length.
_MAX_DIGITS = 900
_MAX_DEPTH = 900
_MAX_STRING_BYTES = 45_000


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"({_STRING_TAIL})', f'"{_STRING_MARKER}$1')


def _unmark(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))


def _apply_parser_limits(marked: Column) -> Column:
    """Quote long numbers, stringify deeply nested values and replace long strings with empty ones.

    Numbers are quoted without a marker, which preserves their value.
    """
    tokens = F.regexp_extract_all(
        marked, F.lit(rf'(?s)"{_STRING_TAIL}|[^"\[\]{{}}]++|.'), 0
    )
    depth_deltas = F.transform(
        tokens,
        lambda token: token.isin("[", "{").cast("int")
        - token.isin("]", "}").cast("int"),
    )
    long_number_pattern = (
        rf"(?<![-+.\w])(?=[-+.\w]{{{_MAX_DIGITS}}})({_NUMBER})(?![-+.\w]|\s*:)"
    )

    def sanitize_token(token: Column, depth: Column) -> Column:
        return (
            F.when(
                token.isin("[", "{") & (depth == _MAX_DEPTH + 1),
                F.concat(F.lit(f'"{_STRING_MARKER}'), token),
            )
            .when(
                token.isin("]", "}") & (depth == _MAX_DEPTH),
                F.concat(token, F.lit('"')),
            )
            .when(
                depth > _MAX_DEPTH,
                F.regexp_replace(F.to_json(F.array(token)), r'\A\["|"\]\z', ""),
            )
            .when(
                ~token.startswith('"'),
                F.regexp_replace(token, long_number_pattern, '"$1"'),
            )
            .when(
                (F.octet_length(token) > _MAX_STRING_BYTES) & (depth > 1),
                f'"{_STRING_MARKER}"',
            )
            .otherwise(token)
        )

    return F.array_join(
        F.zip_with(tokens, cumulative_sum(depth_deltas), sanitize_token), ""
    )


def _parse_document(text: Column, schema: str, sentinel: str) -> Column:
    def parse_marked(marked: Column) -> Column:
        values = F.from_json(
            F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
            f"array<{schema}>",
            _JSON_OPTIONS,
        )
        complete = F.filter(
            F.array(values),
            lambda pair: (F.size(pair) == 2) & (F.to_json(F.get(pair, 1)) == sentinel),
        )
        return F.get(F.get(complete, 0), 0)

    infinities_valid = ~(text.contains("INF") | text.contains("+I")) | text.rlike(
        _STANDARD_INFINITIES
    )
    is_retryable = F.btrim(text, F.lit(" \t\r\n")).endswith(sentinel[-1]) & (
        F.octet_length(text) > _MAX_DIGITS
    )
    fallback = F.when(
        is_retryable, parse_marked(_apply_parser_limits(_mark_strings(text)))
    )
    return F.when(
        infinities_valid, F.coalesce(parse_marked(_mark_strings(text)), fallback)
    )


def array_elements(text: Column) -> Column:
    """Parse exactly one JSON array into its elements. Return null for any other input."""
    return _parse_document(text, "array<string>", '["end"]')


def named_arrays(text: Column) -> Column:
    """Parse exactly one JSON object of arrays into ``(name, elements)`` pairs. Return null for any other input."""
    entries = F.map_entries(
        _parse_document(text, "map<string,array<string>>", '{"end":[]}')
    )
    valid_entries = F.filter(
        F.array(entries),
        lambda pairs: F.forall(pairs, lambda pair: pair["value"].isNotNull()),
    )
    return F.transform(
        F.get(valid_entries, 0),
        lambda pair: F.struct(
            _unmark(pair["key"]).alias("name"), pair["value"].alias("elements")
        ),
    )


def element_to_doubles(element: Column) -> Column:
    """Parse an element as an array of doubles, with null for each entry that is not a finite number.

    Return null if the element is not an array.
    """
    entries = F.when(
        element.startswith("["), F.from_json(element, "array<string>", _JSON_OPTIONS)
    )
    return entries.try_cast("array<double>")


def json_to_doubles(text: Column) -> Column:
    """Like :func:`element_to_doubles`, but for JSON produced by :func:`element_to_json`."""
    marked = _mark_strings(text)
    return element_to_doubles(
        F.when(
            F.octet_length(text) > _MAX_DIGITS, _apply_parser_limits(marked)
        ).otherwise(marked)
    )


def element_to_json(element: Column) -> Column:
    """Serialize an element back to compact JSON for archiving or quarantine."""
    quoted = F.regexp_replace(F.to_json(F.array(_unmark(element))), r"\A\[|\]\z", "")
    # Parsing quotes NaN, infinities and very long numbers without adding a marker.
    restored = F.regexp_replace(
        element,
        f'"(NaN|-?Infinity|{_NUMBER})"|("){_STRING_MARKER}({_STRING_TAIL})',
        "$1$2$3",
    )
    return (
        F.when(element.isNull(), "null")
        .when(element.startswith(_STRING_MARKER), quoted)
        .otherwise(restored)
    )
