"""Strict, lossless JSON parsing built on Spark's VARIANT type.

Unlike ``from_json``, VARIANT distinguishes a missing key from a null and a number from a string.
This module works around four behaviours that make it unsuitable for payment data: it ignores text
after the first value, parses some numbers as doubles, rejects duplicate keys, and rejects an entire
document if a single key is too long or a value is nested too deeply.

Two limits remain: a string can have at most 20 million characters, and a document must fit in a VARIANT.
"""

import secrets
from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let, prefix_scan

# The workarounds insert markers into the text. They are randomly generated per process so senders can't forge them.
_END, _BOX, _KEY, _QUOTE, _BACKSLASH = (f"m{secrets.token_hex(12)}" for _ in range(5))

# A number with an exponent or over 38 digits is "wide": VARIANT would parse it as a double. Before
# parsing it is boxed as ``{_BOX: "<number>"}``. Wide numbers are rare, so a cheap pre-check runs first.
_MAY_HAVE_WIDE_NUMBER = r"[:,\[]\s*+-?[0-9](?:[0-9.]{38}|[0-9.]*+[eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NARROW_NUMBER = r"-?[0-9.]{1,38}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_WIDE_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_NARROW_NUMBER})*+)({_NUMBER})'

# Both are safely below the parser's own limits.
_MAX_KEY_BYTES = 40_000
_MAX_DEPTH = 500
_TOKEN = rf'{_STRING}(?:[ \t\n\r]*+:)?+|"[\s\S]*+|[\[\]{{}}]|[^"\[\]{{}}]++'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Otherwise one such record makes its whole page unparseable."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON text for ``is_object`` and ``get_field``. Assign the result to a column to avoid reparsing."""
    may_exceed_limits = (F.octet_length(text) > _MAX_KEY_BYTES) | (
        F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_DEPTH
    )
    return F.coalesce(
        _parse_with_sentinel(text),
        F.when(
            may_exceed_limits, let(_apply_parser_limits(text), _parse_with_sentinel)
        ),
    )


def is_object(document: Column) -> Column:
    """Check whether the parsed text was exactly one well-formed JSON object. Never returns null."""
    return _is_fully_parsed(document) & is_extracted_object(
        F.try_variant_get(document, "$[0]", f"struct<{_BOX}: string>")
    )


def get_field(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a dotted path, or null if it is missing or can't be cast to ``data_type``."""
    return F.try_variant_get(document, f"$[0].{path}", data_type)


def extract_fields(value: Column, keys: Sequence[str] = ()) -> Column:
    """Extract the given keys into a struct of VARIANT fields. Missing keys become SQL null.

    A single struct cast is several times faster than a path lookup per key, especially for missing keys.
    """
    fields = [f"{_BOX}: string", *[f"`{key}`: variant" for key in keys]]
    return F.try_variant_get(value, "$", f"struct<{', '.join(fields)}>")


def is_extracted_object(fields: Column) -> Column:
    """Check whether an ``extract_fields`` result came from a JSON object."""
    return F.isnotnull(fields) & F.isnull(fields[_BOX])


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of keys to VARIANTs. Return null for any other value."""

    def restore_long_keys(fields: Column) -> Column:
        def restore_key(key: Column, _: Column) -> Column:
            long_key = F.try_element_at(fields, F.regexp_replace(key, "b$", "a")).cast(
                "string"
            )
            return F.when(key.startswith(_KEY), long_key).otherwise(key)

        return F.transform_keys(
            F.map_filter(fields, lambda key, _: ~key.like(f"{_KEY}%a")), restore_key
        )

    return F.when(
        F.isnull(get_wide_number(value)),
        let(value.try_cast("map<string, variant>"), restore_long_keys),
    )


def get_wide_number(value: Column) -> Column:
    """Return the original text of a boxed number, or null for any other value."""
    return extract_fields(value)[_BOX]


def get_integer(value: Column) -> Column:
    """Return the value as a long if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def kind(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array')"
    )
    mapped_type = F.try_element_at(
        type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.coalesce(
        F.when(is_extracted_object(extract_fields(value)), "object"),
        mapped_type,
        F.lit("number"),
    )


def to_json_text(value: Column) -> Column:
    """Serialize the value to JSON text without losing numeric precision."""
    unboxed = F.regexp_replace(
        F.to_json(value), rf'\{{"{_BOX}":"([^"]*)"\}}|"{_KEY}\w*a":|,"{_KEY}\w*b"', "$1"
    )
    return _replace(_replace(unboxed, _QUOTE, '"'), _BACKSLASH, "\\")


def _parse_with_sentinel(text: Column) -> Column:
    """Parse the text as ``[value, _END]``. The sentinel is at index 1 only if there is no trailing content."""
    boxed = F.regexp_replace(text, _NEXT_WIDE_NUMBER, f'$1{{"{_BOX}":"$2"}}')
    lossless_text = F.when(text.rlike(_MAY_HAVE_WIDE_NUMBER), boxed).otherwise(text)
    return F.try_parse_json(F.concat(F.lit("["), lossless_text, F.lit(f',"{_END}"]')))


def _is_fully_parsed(document: Column) -> Column:
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_END)


def _apply_parser_limits(text: Column) -> Column:
    """Shorten long keys and box deeply nested values like wide numbers. Return null if one of those is malformed."""

    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def annotate_token(token: Column, depth_after: Column) -> Column:
        depth = F.greatest(depth_after, depth_after - get_depth_delta(token))
        return F.struct(
            token.alias("text"),
            get_depth_delta(token).alias("step"),
            depth.alias("depth"),
        )

    def rewrite_tokens(tokens: Column) -> Column:
        max_depth = F.greatest(F.array_max(tokens["depth"]), F.lit(_MAX_DEPTH))
        start_depths = F.sequence(F.lit(_MAX_DEPTH), max_depth, F.lit(_MAX_DEPTH))
        is_valid = F.forall(
            start_depths,
            lambda depth: _is_fully_parsed(
                let(_extract_depth_layer(tokens, depth), _parse_with_sentinel)
            ),
        )
        return F.when(is_valid, F.array_join(F.transform(tokens, _box_if_too_deep), ""))

    def annotate_tokens(tokens: Column) -> Column:
        return F.zip_with(
            tokens,
            prefix_scan(F.transform(tokens, get_depth_delta), add),
            annotate_token,
        )

    return let(
        let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), annotate_tokens),
        rewrite_tokens,
    )


def _extract_depth_layer(tokens: Column, start_depth: Column) -> Column:
    """Build a JSON array of the values that open at ``start_depth``, each truncated to ``_MAX_DEPTH`` levels."""

    def render_token(token: Column) -> Column:
        relative_depth = token["depth"] - start_depth
        is_opening = token["step"] > 0
        return (
            F.when(
                is_opening & (relative_depth == 0), F.concat(F.lit(","), token["text"])
            )
            .when(is_opening & (relative_depth == _MAX_DEPTH), "[]")
            .when(
                relative_depth.between(0, _MAX_DEPTH - 1),
                _shorten_long_key(token["text"]),
            )
        )

    return F.concat(
        F.lit("[0"), F.array_join(F.transform(tokens, render_token), ""), F.lit("]")
    )


def _box_if_too_deep(token: Column) -> Column:
    text = token["text"]
    is_at_limit = token["depth"] == _MAX_DEPTH
    return (
        F.when(token["depth"] < _MAX_DEPTH, _shorten_long_key(text))
        .when(is_at_limit & (token["step"] > 0), F.concat(F.lit(f'{{"{_BOX}":"'), text))
        .when(is_at_limit & (token["step"] < 0), F.concat(text, F.lit('"}')))
        .otherwise(
            F.translate(
                _replace(_replace(text, '"', _QUOTE), "\\", _BACKSLASH), "\t\n\r", "   "
            )
        )
    )


def _shorten_long_key(token: Column) -> Column:
    """Rewrite a long ``"key":`` as ``"<alias>a":"key","<alias>b":``. Keys are stored sorted, so these stay adjacent."""
    key = F.regexp_extract(token, _STRING, 0)
    alias = F.concat_ws(
        "", F.lit(_KEY), F.sha2(F.try_parse_json(key).try_cast("string"), 256)
    )
    is_long_key = (F.octet_length(token) > _MAX_KEY_BYTES) & token.rlike(
        rf"\A{_STRING}\s*+:\z"
    )
    return F.when(
        is_long_key, F.format_string('"%1$sa":%2$s,"%1$sb":', alias, key)
    ).otherwise(token)


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
