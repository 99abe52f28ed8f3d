"""Strict parsing and serialization of JSON string columns.

Keys are case-sensitive, and duplicate keys resolve to the last value. A value that does not match
the schema or cannot be cast losslessly becomes null without affecting the rest of the document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""

# Envelope keys are random so that input cannot close the envelope and inject a forged one.
_SENTINEL = f"s{uuid.uuid4().hex[:12]}"

# SQL templates that cast a JSON value's string ``{0}`` to each supported type, or null on failure.
_CONVERSIONS = {
    "string": "{0}",
    "bigint": """coalesce(try_cast({0} AS bigint), try_cast(
        if(try_cast({0} AS decimal(38, 18)) % 1 = 0, try_cast({0} AS decimal(38, 18)), null)
        AS bigint))""",
    "double": "if({0} RLIKE '[0-9]$', try_cast({0} AS double), null)",
    "boolean": "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END",
    "timestamp_ntz": "if({0} LIKE '____-__-__%', try_cast({0} AS timestamp_ntz), null)",
}


def _string_typed_ddl(data_type: DataType) -> str:
    """Return the DDL of ``data_type`` with all scalars as strings, which accept any JSON value."""
    match data_type:
        case StructType():
            return f"struct<{', '.join(f'`{f.name}`:{_string_typed_ddl(f.dataType)}' for f in data_type)}>"
        case ArrayType():
            return f"array<{_string_typed_ddl(data_type.elementType)}>"
        case MapType():
            return f"map<string, {_string_typed_ddl(data_type.valueType)}>"
    return "string"


def _cast_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts ``value`` from its :func:`_string_typed_ddl` type to ``data_type``."""
    item = f"item{depth}"
    match data_type:
        case StructType():
            raw_fields = {field.name: f"{value}.`{field.name}`" for field in data_type}
            fields = {
                f.name: _cast_sql(raw_fields[f.name], f.dataType, depth)
                for f in data_type
            }
            struct_args = ", ".join(
                f"'{name}', {field}" for name, field in fields.items()
            )
            converted = f"if({value} IS NULL, null, named_struct({struct_args}))"
            return value if fields == raw_fields else converted
        case ArrayType():
            element = _cast_sql(item, data_type.elementType, depth + 1)
            return (
                value if element == item else f"transform({value}, {item} -> {element})"
            )
        case MapType():
            keys = f"map_keys({value})"
            deduped = f"""if(array_size(array_distinct({keys})) = array_size({keys}), {value},
                map_from_entries(filter(map_entries({value}), ({item}, place) ->
                    NOT array_contains(slice({keys}, place + 2, size({keys})), {item}.key))))"""
            map_value = _cast_sql(item, data_type.valueType, depth + 1)
            converted = f"transform_values({deduped}, (_, {item}) -> {map_value})"
            return deduped if map_value == item else converted
    return _CONVERSIONS[data_type.simpleString()].format(value)


def _parse_json_sql(column: str, data_type: str) -> str:
    """Build SQL that parses ``column`` into a typed one-element array, or null for invalid JSON.

    Spark's parsers ignore anything after the first value, so the input is wrapped in an envelope
    that only parses intact when it contains exactly one value. ``from_json`` is the fast path: it
    handles documents with the expected nesting (nearly all) in a third of the time of the variant
    functions. Those are the fallback, because only they can null out a single mismatched value.
    This also configures the session so they accept duplicate keys, as ``from_json`` does.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    target_type = DataType.fromDDL(data_type)
    wrapped = f"""concat('{{"{_SENTINEL}":{{"{_SENTINEL}0":', {column}, ',"{_SENTINEL}1":null}}}}')"""
    envelope_ddl = f"struct<{_SENTINEL}:map<string, {_string_typed_ddl(target_type)}>, misfit:string>"
    fast_path = f"from_json({wrapped}, '{envelope_ddl}', {_STRICT_JSON})"
    fallback = f"try_variant_get(try_parse_json(doc.misfit), '$', '{envelope_ddl}')"
    is_intact = f"map_keys(sealed) = array('{_SENTINEL}0', '{_SENTINEL}1')"
    return f"""transform(
        transform(array({fast_path}), doc -> if(doc.misfit IS NULL, doc, {fallback}).{_SENTINEL}),
        sealed -> transform(
            if({is_intact}, slice(map_values(sealed), 1, 1), null),
            texts -> {_cast_sql("texts", target_type)}))[0]"""


def parse_json_column(column: str, data_type: str, key: str | None = None) -> Column:
    """Parse the JSON string in ``column``, or its top-level ``key``, as DDL type ``data_type``.

    Returns null for invalid JSON, JSON null, a missing key or a value that cannot be cast.
    """
    if key:
        return parse_json_column(column, f"struct<`{key}`:{data_type}>")[key]
    return F.expr(f"{_parse_json_sql(column, data_type)}[0]")


def inspect_json(column: str, data_type: str = "struct<>") -> Column:
    """Return a struct of the JSON's ``shape`` and its ``value`` per :func:`parse_json_column`.

    The shapes are ``missing``, ``invalid``, ``json_null``, ``object``, ``array`` and ``scalar``.
    """
    shape = rf"""CASE
        WHEN {column} IS NULL THEN 'missing'
        WHEN parsed IS NULL THEN 'invalid'
        ELSE CASE regexp_extract({column}, r'\S', 0)
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'json_null' ELSE 'scalar'
        END END"""
    lambda_sql = f"parsed -> struct({shape} AS shape, parsed[0] AS value)"
    return F.expr(
        f"transform(array({_parse_json_sql(column, data_type)}), {lambda_sql})[0]"
    )


def build_struct(**fields: Column | str) -> Column:
    """Build a struct from named fields. String values are treated as column names."""
    pairs = ((F.lit(name), value) for name, value in fields.items())
    return F.named_struct(*(arg for pair in pairs for arg in pair))


def json_object(**fields: Column | str) -> Column:
    """Serialize the given fields as a JSON object, omitting null fields."""
    return F.to_json(build_struct(**fields), {"ignoreNullFields": "true"})


def add_json_members(column: str, **members: Column) -> Column:
    """Append JSON strings under new keys to the non-empty object in ``column``, without parsing.

    Null members are omitted.
    """
    prefix = F.expr(f"left({column}, length({column}) - 1)")
    new_members = (
        F.concat(F.lit(f'"{key}":'), value) for key, value in members.items()
    )
    return F.concat(F.concat_ws(",", prefix, *new_members), F.lit("}"))
