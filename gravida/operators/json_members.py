"""Extract members from JSON strings that may be malformed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED_NUMBERS_JSON = "_sealed"

# Captures everything from the previous match to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]..\\uD[C-F].."


def with_json_members(
    df: DataFrame,
    json_col: str,
    *,
    as_json: Mapping[str, str],
    as_text: Mapping[str, str],
) -> DataFrame:
    """Extract members of ``json_col`` as columns. Both mappings are from column name to dotted path.

    ``as_json`` returns compact JSON: strings keep their quotes, and JSON null becomes the string
    ``null``. ``as_text`` decodes strings and converts JSON null to SQL null. The result is null if
    the member is missing or the input is not exactly one valid JSON value.
    """
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the input in
    # an array with its own hash as a sentinel: only valid input leaves that as the second element.
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get(_QUOTED_NUMBERS_JSON, "$[1]", "bigint") == sentinel

    def get_member(path: str, dtype: str) -> Column:
        return F.when(
            is_valid, F.try_variant_get(_QUOTED_NUMBERS_JSON, f"$[0].{path}", dtype)
        )

    def restore_raw_value(name: str, path: str) -> Column:
        """Re-extract numbers, arrays and objects, as a variant sorts keys and reformats numbers."""
        # The first character rules out nearly every string. Very large numbers parse as Infinity.
        may_need_raw = F.col(name).rlike(r'^"?(?:[-0-9\[{]|Infinity)')
        needs_raw = may_need_raw & (
            F.schema_of_variant(get_member(path, "variant")) != "STRING"
        )
        return F.when(needs_raw, _extract_raw_json(json_col, path)).otherwise(
            F.col(name)
        )

    members = {
        name: F.to_json(get_member(path, "variant")) for name, path in as_json.items()
    }
    members |= {name: get_member(path, "string") for name, path in as_text.items()}
    paths = {**as_json, **as_text}
    return (
        df.withColumn(_QUOTED_NUMBERS_JSON, F.try_parse_json(wrapped_json))
        .withColumns(members)
        .withColumns(
            {name: restore_raw_value(name, path) for name, path in paths.items()}
        )
        .drop(_QUOTED_NUMBERS_JSON)
    )


def _extract_raw_json(json_col: str, path: str) -> Column:
    """Extract a member of valid JSON in compact form, preserving number literals exactly.

    Spark would convert numbers to doubles, so they are temporarily quoted as strings and marked
    with the input's hash.
    """
    marker, quote = F.concat(
        F.lit("#"), F.xxhash64(json_col).cast("string"), F.lit(";")
    ), F.lit('"')
    prefix = F.concat(quote, marker)
    suffix = F.concat(marker, quote)
    quoted_json = F.regexp_replace(
        json_col,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix),
    )
    extracted = F.get_json_object(quoted_json, f"$.{path}")
    for delimiter in (prefix, suffix, marker):
        extracted = F.replace(extracted, delimiter)

    def decode_surrogate_pair(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit(r"\u"))), "UTF-16BE")
        return F.when(token.rlike(_SURROGATE_PAIR_PATTERN), character).otherwise(token)

    # Spark's writer escapes characters beyond U+FFFF, which JSON does not require.
    tokens = F.regexp_extract_all(
        extracted, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )
    return F.array_join(F.transform(tokens, decode_surrogate_pair), "")
