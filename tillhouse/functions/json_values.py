"""Strict JSON parsing into Spark's VARIANT type, and predicates on the parsed values.

Parsing directly into a struct is not sufficient: it accepts trailing text, cannot distinguish a missing key from a
JSON null, and drops a whole file if one record has the wrong type. A variant preserves each value's type, so records
can be validated individually without leaving the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.session import DUPLICATE_JSON_KEYS, apply_defaults

_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,18}+)(?![0-9.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# From the end of the last match, skip everything up to the next number that is not a plain integer.
_NEXT_FRACTION_PATTERN = rf'\G((?:[^"0-9-]+|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
# The parser rejects 1,000 levels of nesting, and `with_json_items` adds up to two.
_MAX_NESTING_DEPTH = 997
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_items(
    rows: DataFrame, name: str, text: Column, *, fractions_as_text: bool = False
) -> DataFrame:
    """Add column `name`, an array of variants holding the JSON array elements in `text`, or its single non-array value.

    The column is null unless the text is exactly one JSON value in strict syntax.

    A variant does not preserve number formatting. With `fractions_as_text`, all numbers except plain integers
    are quoted before parsing, so `12.50` is still `12.50` when read as a string.

    For duplicate object keys, the last value is used. Spark only exposes this as a session setting, which
    `build_session` sets. It is read at execution time, so it is also set here for any session that lacks a value.
    """
    apply_defaults(rows.sparkSession, DUPLICATE_JSON_KEYS)
    source = (
        F.regexp_replace(text, _NEXT_FRACTION_PATTERN, '$1"$2"')
        if fractions_as_text
        else text
    )
    # The parser stops after the first value, so append the text's hash as a sentinel to detect trailing text.
    sentinel = F.xxhash64(text).cast("string")
    opening, closing = (
        F.when(looks_like_json_array(text), "").otherwise(bracket) for bracket in "[]"
    )
    wrapped_json = F.concat(
        F.lit("["), opening, source, closing, F.lit(",["), sentinel, F.lit("]]")
    )
    parsed_df = rows.withColumn(
        name,
        evaluate_once(
            F.from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON_OPTIONS)
        ),
    )

    items = F.get(name, 0)
    parsed_sentinel = F.get(F.get(name, 1), 0)
    is_single_value = (get_string_at(parsed_sentinel, "$") == sentinel) & (
        looks_like_json_array(text) | (F.size(items) == 1)
    )
    return parsed_df.withColumn(name, F.when(is_single_value, items))


def with_json_object(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse `text` into variant column `name`, preserving number formatting; null if it is not a JSON object."""
    value = F.get(name, 0)
    parsed_df = with_json_items(rows, name, text, fractions_as_text=True)
    return parsed_df.withColumn(
        name, F.when(~looks_like_json_array(text) & is_object(value), value)
    )


def looks_like_json_array(text: Column) -> Column:
    """Return true if the text starts with `[`, ignoring leading whitespace."""
    return text.rlike(r"\A[ \t\r\n]*\[")


def exceeds_max_depth(text: Column) -> Column:
    """Return true if the nesting depth exceeds the parser's limit, beyond which even valid JSON cannot be parsed."""
    brackets = F.split(
        F.regexp_replace(text, rf'{_STRING_PATTERN}|"[\s\S]*|[^"\[\]{{}}]++', ""), ""
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth > _MAX_NESTING_DEPTH, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    return F.aggregate(brackets, F.lit(0), update_depth) > _MAX_NESTING_DEPTH


def get_variant_at(value: Column, path: str) -> Column:
    """Return the variant at a JSON path. The result is SQL null for a missing path, but not for a JSON null."""
    return F.try_variant_get(value, path, "variant")


def get_string_at(value: Column, path: str, if_absent: str | None = None) -> Column:
    """Return the value at a JSON path as a string: null for JSON null, `if_absent` if the key is missing."""
    text = F.try_variant_get(value, path, "string")
    return (
        text
        if if_absent is None
        else F.when(is_absent(value, path), if_absent).otherwise(text)
    )


def is_absent(value: Column, path: str) -> Column:
    """Return true if the path is missing. A JSON null counts as present."""
    return get_variant_at(value, path).isNull()


def is_object(value: Column, path: str = "$") -> Column:
    """Return true if the value at the path is a JSON object."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_string(value: Column, path: str = "$") -> Column:
    """Return true if the value at the path is a JSON string."""
    return F.schema_of_variant(get_variant_at(value, path)).eqNullSafe("STRING")


def elements(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at the path as variants, or null if it is not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def conforms_to_type(value: Column, data_type: DataType, path: str = "$") -> Column:
    """Return true if the JSON at the path can be read as `data_type` without dropping or fabricating a value.

    Null and missing values conform to every type, numbers are accepted as strings, and keys not in the struct
    schema are ignored.
    """
    if isinstance(data_type, StructType):
        all_conform = is_object(value, path)
        for field in data_type:
            all_conform &= conforms_to_type(
                value, field.dataType, f"{path}.{field.name}"
            )
        return all_conform | get_string_at(value, path).isNull()
    if isinstance(data_type, ArrayType):
        all_conform = F.forall(
            elements(value, path),
            lambda element: conforms_to_type(element, data_type.elementType),
        )
        return F.coalesce(all_conform, get_string_at(value, path).isNull())
    variant_type = F.coalesce(
        F.schema_of_variant(get_variant_at(value, path)), F.lit("VOID")
    )
    if isinstance(data_type, StringType):
        return variant_type.isin(
            "STRING", "VOID", "BIGINT", "DOUBLE"
        ) | variant_type.startswith("DECIMAL")
    if isinstance(data_type, LongType):
        return variant_type.isin("BIGINT", "VOID")
    raise TypeError(f"no JSON rule for {data_type.simpleString()}")
