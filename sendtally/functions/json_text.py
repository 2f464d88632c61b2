"""Parse valid JSON one level at a time, so a type mismatch cannot affect sibling values.

With a string schema, ``from_json`` returns strings unquoted and other values as JSON text, making
``"{}"`` indistinguishable from ``{}``. To avoid this, every string is prefixed with a marker before
parsing, and the results are converted back to plain JSON text.

The expressions are deeply nested, so they are built as SQL strings, which need only one JVM call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def members(json_sql: str) -> Column:
    """Parse the JSON object in the SQL expression ``json_sql`` into a map of key to JSON text.

    Key order is preserved, and duplicate keys keep their last value. Non-objects yield null.
    """
    return expr(_object_members_sql(json_sql))


def entries(json_sql: str) -> Column:
    """Return the ``members`` of an object, or an array's elements keyed by zero-based index."""
    indexed = f"transform({_array_elements_sql(json_sql)}, (element, i) -> struct(string(i), element))"
    return expr(
        f"coalesce({_object_members_sql(json_sql)}, map_from_entries({indexed}))"
    )


def entry_count(text: Column) -> Column:
    """Count an object's distinct keys or an array's elements. Other values yield null."""
    key_count = array_size(array_distinct(json_object_keys(text)))
    return coalesce(key_count, json_array_length(text))


def string_value(text: Column) -> Column:
    """Decode a JSON string. Other values yield null."""
    parsed_array = from_json(concat(lit("["), text, lit("]")), "array<string>")
    return when(text.startswith('"'), get(parsed_array, 0))


def lenient_parse_sql(json_sql: str, schema: DataType) -> str:
    """Build SQL that parses JSON text as ``schema``, replacing values of the wrong type with null.

    Variants do not support duplicate keys, so a value with any becomes an empty object or array.
    """
    match schema:
        case StructType() if _is_flat(schema):
            return f"from_json({_if_starts_with_sql(json_sql, '{')}, '{schema.simpleString()}')"
        case StructType():
            fields = ", ".join(
                f"'{field.name}', "
                + lenient_parse_sql(f"object['{field.name}']", field.dataType)
                for field in schema
            )
            return _let_sql(
                "object",
                _object_members_sql(json_sql),
                f"nvl2(object, named_struct({fields}), NULL)",
            )
        case MapType():
            value = lenient_parse_sql("value", schema.valueType)
            return f"transform_values({_object_members_sql(json_sql)}, (key, value) -> {value})"
        case ArrayType():
            element = lenient_parse_sql("element", schema.elementType)
            return f"transform({_array_elements_sql(json_sql)}, element -> {element})"
        case VariantType():
            empty_container = (
                f"try_parse_json(left({json_sql}, 1) || right({json_sql}, 1))"
            )
            return f"coalesce(try_parse_json({json_sql}), {empty_container})"
    return (
        f"get(from_json('[' || {json_sql} || ']', 'array<{schema.simpleString()}>'), 0)"
    )


def has_duplicate_keys_sql(value: str, schema: DataType) -> str | None:
    """Build a SQL predicate for duplicate map keys in a parsed ``value``; None if it has no maps."""
    match schema:
        case StructType():
            predicates = [
                has_duplicate_keys_sql(f"{value}.{field.name}", field.dataType)
                for field in schema
            ]
        case ArrayType():
            element_predicate = has_duplicate_keys_sql("part", schema.elementType)
            predicates = [
                element_predicate and f"exists({value}, part -> {element_predicate})"
            ]
        case MapType():
            key_predicate = f"size(array_distinct(map_keys({value}))) < size({value})"
            predicates = [
                key_predicate,
                has_duplicate_keys_sql(
                    f"map_values({value})", ArrayType(schema.valueType)
                ),
            ]
        case _:
            predicates = []
    return " OR ".join(filter(None, predicates)) or None


def _is_flat(schema: StructType) -> bool:
    return not any(
        isinstance(f.dataType, StructType | MapType | ArrayType) for f in schema
    )


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _if_starts_with_sql(json_sql: str, bracket: str) -> str:
    return f"if(startswith({json_sql}, '{bracket}'), {json_sql}, NULL)"


def _mark_strings_sql(json_sql: str, bracket: str) -> str:
    return f"""regexp_replace({_if_starts_with_sql(json_sql, bracket)}, r'"{_STRING_TAIL_PATTERN}', '"#$1')"""


def _unmark_strings_sql(value: str) -> str:
    quoted = f"btrim(to_json(array(substr({value}, 2))), '[]')"
    unmarked = f"""regexp_replace({value}, r'"#{_STRING_TAIL_PATTERN}', '"$1')"""
    return f"CASE WHEN startswith({value}, '#') THEN {quoted} ELSE coalesce({unmarked}, 'null') END"


def _array_elements_sql(json_sql: str) -> str:
    return f"transform(from_json({_mark_strings_sql(json_sql, '[')}, 'array<string>'), raw -> {_unmark_strings_sql('raw')})"


def _object_members_sql(json_sql: str) -> str:
    pairs = f"map_entries(from_json({_mark_strings_sql(json_sql, '{')}, 'map<string,string>'))"
    last_pair = "element_at(filter(pairs, pair -> pair.key = name), -1)"
    dedup_sql = (
        f"if(size(names) = size(pairs), pairs, transform(names, name -> {last_pair}))"
    )
    unique_pairs = _let_sql(
        "pairs", pairs, _let_sql("names", "array_distinct(pairs.key)", dedup_sql)
    )
    unmarked = f"transform({unique_pairs}, pair -> struct(substr(pair.key, 2), {_unmark_strings_sql('pair.value')}))"
    return f"map_from_entries({unmarked})"
