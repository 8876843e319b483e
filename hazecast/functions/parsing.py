"""Strict JSON and ISO 8601 timestamp parsing, as SQL expressions that can be nested in lambdas."""

import uuid

from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?\z"
_ISO_MINUTES_LENGTH = len("2024-01-01T00:00")
_ISO_SECONDS_LENGTH = len("2024-01-01T00:00:00")
# The field name is random so that input text cannot spoof the JSON envelope wrapped around it.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_json_object_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses ``json_expr`` with ``schema``, or null unless it is one JSON object.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing text.
    To detect both, the input is parsed as the first element of an array whose second element must
    be a sentinel.

    A value of the wrong type, such as a quoted number, becomes null without affecting other values.
    Only the rare inputs that fail the typed parse are reparsed to distinguish type mismatches from
    malformed JSON.
    """
    typed_schema = StructType.fromDDL(schema).add(_SENTINEL_FIELD, "boolean")
    variant_schema = (
        typed_schema.simpleString()
        .replace(":double", ":variant")
        .replace("<double>", "<variant>")
    )
    variant_parse_sql = (
        f"array(from_json({json_expr}, '{variant_schema}', {_STRICT_JSON_OPTIONS}))"
    )
    fallback_sql = f"transform({variant_parse_sql}, loose -> {_extract_numeric_variants_sql('loose', typed_schema)})[0]"
    is_well_formed = f"{_parse_with_sentinel_sql(json_expr, f'struct<{_SENTINEL_FIELD}: boolean>')} IS NOT NULL"
    typed_parse_sql = _parse_with_sentinel_sql(json_expr, typed_schema.simpleString())
    return f"coalesce({typed_parse_sql}, if({is_well_formed}, {fallback_sql}, NULL))"


def _parse_with_sentinel_sql(json_expr: str, schema: str) -> str:
    envelope_sql = f"""concat('{{"{_SENTINEL_FIELD}":[', {json_expr}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    parse_sql = f"from_json({envelope_sql}, '{_SENTINEL_FIELD} array<{schema}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"get(read.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD} AND read.corrupt IS NULL"
    )
    # Filter a one-element array to validate the result without reparsing it for each field access.
    return (
        f"get(filter(array({parse_sql}), read -> {is_valid}), 0).{_SENTINEL_FIELD}[0]"
    )


def _extract_numeric_variants_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the variants in ``expr`` back to the doubles in ``data_type``.

    Non-numeric variants become null.
    """
    if isinstance(data_type, DoubleType):
        return f"try_cast(to_json({expr}) AS double)"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, entry -> {_extract_numeric_variants_sql('entry', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"{_extract_numeric_variants_sql(f'{expr}.{f.name}', f.dataType)} AS {f.name}"
            for f in data_type
        )
        return f"struct({', '.join(fields)})"
    return expr


def parse_timestamp_sql(text_expr: str, utc_offset_seconds: str = "0") -> str:
    """Build SQL that parses ``yyyy-MM-ddTHH:mm[:ss][Z|±HH:MM]`` timestamps.

    Other formats and invalid dates or times yield null. A value without an explicit offset is
    interpreted as local time at ``utc_offset_seconds``.
    """
    is_local = f"length({text_expr}) IN ({_ISO_MINUTES_LENGTH}, {_ISO_SECONDS_LENGTH})"
    suffix_sql = f"substr({text_expr}, {_ISO_MINUTES_LENGTH + 1})"
    normalized_sql = (
        f"concat(substr({text_expr}, 1, {_ISO_MINUTES_LENGTH}), if(startswith({suffix_sql}, ':'), '', ':00'),"
        f" {suffix_sql}, if({is_local}, 'Z', ''))"
    )
    offset_micros_sql = f"if({is_local}, {utc_offset_seconds}, 0) * 1000000L"
    timestamp_sql = f"timestamp_micros(unix_micros(try_cast({normalized_sql} AS timestamp)) - {offset_micros_sql})"
    return f"if({text_expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {timestamp_sql}, NULL)"
