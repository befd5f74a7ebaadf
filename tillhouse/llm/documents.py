"""Shared document schema for the operators, and helpers for joining their results back to the input rows.

A document table requires the columns `doc_id` and `text`. All operators handle edge cases the same way:

- Null text is treated as an empty string.
- Null IDs sort last.
- Rows with the same ID and text are one document, and each row receives that document's result.
- Rows with the same ID but different text are separate documents, ordered by a hash of the text.
- Other columns are never read. When they are passed through, result columns overwrite any with the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document within a job. The column order defines the document sort order.
DOCUMENT_KEY_COLUMNS = ["_doc", "_version"]
DOCUMENT_KEY_SCHEMA = "_doc long, _version int"

_MAX_ID = 2**63 - 1
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def document_key(*extra_cols: Column) -> list[Column]:
    """Build the `DOCUMENT_KEY_COLUMNS` expressions. `extra_cols` are any other inputs that the result depends on."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("_doc"),
        F.hash(text_or_empty(), *extra_cols).alias("_version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY_COLUMNS` and `text` of every row."""
    return documents.select(*document_key(), text_or_empty().alias("text"))


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each row into a `_row` struct so its column names cannot collide with a job's internal columns."""
    return df.select(F.struct("*").alias("_row"), *extra_cols)


def unpack_rows(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Expand the `_row` struct and append `result_cols`, which replace any columns with the same name."""
    passthrough_cols = [
        name
        for name in df.schema["_row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("_row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Pack the documents and left join `results` on `DOCUMENT_KEY_COLUMNS`. Unmatched documents get null results."""
    return pack_rows(documents, *document_key()).join(
        results, DOCUMENT_KEY_COLUMNS, "left"
    )
