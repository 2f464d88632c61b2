"""Strict decoding of response bodies, shared by the list, detail and metric feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from sendtally.functions.evaluation import evaluate_once
from sendtally.functions.json_text import (
    lenient_parse_sql,
    members,
    has_duplicate_keys_sql,
)
from sendtally.schemas import STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_TRIMMED_BODY_SQL = r"btrim(body, ' \t\r\n')"


def decode_body(responses: DataFrame, schema: DataType) -> DataFrame:
    """Parse ``body`` into ``document`` and add a ``fits`` flag for whether it matches ``schema``.

    The document is null unless the body is exactly one valid JSON object. A field, element or map
    value with a type mismatch becomes null and sets ``fits`` to false, leaving other values intact.
    For duplicate keys the last value is used. Only these edge cases are parsed more than once.
    """
    matches_schema = col("_parsed").isNotNull()
    has_duplicate_keys = expr(
        has_duplicate_keys_sql("_parsed", schema) or "false"
    ).eqNullSafe(True)
    document = when(matches_schema & ~has_duplicate_keys, col("_parsed")).when(
        _is_json_object(), expr(lenient_parse_sql(_TRIMMED_BODY_SQL, schema))
    )
    return (
        responses.withColumn("_parsed", evaluate_once(_parse_body_strict(schema)))
        .select(
            "*", matches_schema.alias("fits"), evaluate_once(document).alias("document")
        )
        .drop("_parsed")
    )


def decode_body_as_map(responses: DataFrame) -> DataFrame:
    """Add ``document`` as a map of keys to raw JSON values, for bodies without a fixed schema."""
    document = when(_is_json_object(), members(_TRIMMED_BODY_SQL))
    return responses.withColumn("document", evaluate_once(document))


def _is_json_object() -> Column:
    return _parse_body_strict(record(_=STRING)).isNotNull()


def _parse_body_strict(schema: DataType) -> Column:
    """Parse the body, returning null unless it is a single JSON value that matches ``schema``.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an envelope
    between two sentinel keys. The keys derive from the body's own hash, which it cannot contain.
    The envelope has exactly those keys only if the body has no extra or unclosed delimiters.
    """
    body_hash = xxhash64("body").cast("string")
    start_key = concat(lit("<"), body_hash)
    end_key = concat(body_hash, lit(">"))
    parts = ['{"sealed":{"', start_key, '":[', col("body"), '],"', end_key, '":null}}']
    envelope_schema = record(sealed=MapType(STRING, ArrayType(schema)), misfit=STRING)

    def unwrap(envelope: Column) -> Column:
        values = get(map_values(envelope.sealed), 0)
        has_expected_keys = map_keys(envelope.sealed) == array(start_key, end_key)
        return when(
            envelope.misfit.isNull() & has_expected_keys & (size(values) == 1),
            values[0],
        )

    parsed = from_json(concat(*map(lit, parts)), envelope_schema, _STRICT_JSON_OPTIONS)
    return transform(array(parsed), unwrap)[0]


def body_error_reason(payload: Column) -> Column:
    """Return a decoded response's error reason, or null if valid. ``payload`` is its required field.

    Callers can chain more ``when`` clauses for feed-specific errors.
    """
    return (
        when(col("body").isNull() | (col("body") == ""), "empty_body")
        .when(col("document").isNull(), "bad_json")
        .when(payload.isNull(), "no_payload")
    )


def with_error_reason(decoded_df: DataFrame, error_reason: Column) -> DataFrame:
    """Add ``error_reason`` as ``reason`` and keep the raw body only for rows with an error."""
    flagged_df = decoded_df.withColumn("reason", error_reason)
    return flagged_df.withColumn("body", when(col("reason").isNotNull(), col("body")))
