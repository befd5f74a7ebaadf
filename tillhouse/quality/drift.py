"""Schema drift detection: report every field and JSON type observed in the raw files."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS = pa.list_(
    pa.struct(
        {"field_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def schema_drift(files: DataFrame) -> DataFrame:
    """Return the occurrence count, file count and first and last seen times for each field path and JSON type.

    Paths use dot notation, with `[]` for array elements, as in `purchase_units[].amount.value`. Files nested
    too deeply to parse are counted under an empty path and the type `too_deep`.
    """
    fields = files.select("uploaded_at", F.inline(_count_fields(F.col("content"))))
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("files"),
        F.min("uploaded_at").alias("first_seen"),
        F.max("uploaded_at").alias("last_seen"),
    )


def _count_fields(content: Column) -> Column:
    """Count the values in one file's records by path and type.

    Spark's built-in functions cannot traverse arbitrary nesting in one pass, so this uses a Python UDF. The
    functions are nested so that they are serialized by value and executors do not need this package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def count_fields(text: str) -> list[tuple[bytes, str, int]]:
        try:
            parsed = json.loads(text, parse_int=float, parse_constant=reject_constant)
        except ValueError:
            return []
        except RecursionError:
            return [(b"", "too_deep", 1)]
        records = [
            record
            for record in (parsed if isinstance(parsed, list) else [parsed])
            if isinstance(record, dict)
        ]
        stack = [field for record in records for field in record.items()]
        counts = Counter()
        while stack:
            path, value = stack.pop()
            counts[path, type(value)] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        return [
            (path.encode(errors="replace"), _JSON_TYPES[value_type], count)
            for (path, value_type), count in counts.items()
        ]

    @F.arrow_udf(
        "array<struct<field_path: string, json_type: string, occurrences: long>>"
    )
    def count_fields_udf(texts: pa.Array) -> pa.Array:
        return pa.array([count_fields(text.as_py()) for text in texts], _FIELD_COUNTS)

    return count_fields_udf(content)
