"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_doc _version _row found removed kept n_words score predicted fingerprint component_id root contaminated "
    "item_ids blob secrets path position slot block stream rank language weight hash seed a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMN_NAMES` that is not already present."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wéWñ')}{rng.randrange(5000)}" for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, duplicate rows, ids and texts, and passages at every alignment."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    shared_passage_rows = [
        (
            100 + offset,
            f"{generate_text(100 + offset, offset)} {passage} {generate_text(200 + offset, 5)}",
        )
        for offset in range(30)
    ]
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "Two Words"),
        (5, long_text),
        (6, f"{generate_text(3, 9)}\n{long_text[5000:9000]} 😀 {generate_text(4, 9)}"),
        (7, generate_text(5, 200)),
        (7, generate_text(5, 200)),
        (8, generate_text(5, 200)),
        (9, generate_text(6, 80)),
        (9, generate_text(7, 80)),
        (10, f"{generate_text(8, 60)} {generate_text(8, 60)}"),
        (11, "la " * 400),
        (12, "oh " + "la " * 90),
        (-13, generate_text(9, 120)),
        (14, generate_text(9, 120).replace(" ", "\t ")),
        (None, generate_text(6, 80)),
        *shared_passage_rows,
    ]


def generate_repetitive_documents(
    seed: int, alphabet: str, count: int = 60
) -> list[tuple]:
    """Generate documents from a tiny vocabulary, so that short repeated n-grams overlap in many ways."""
    rng = random.Random(seed)
    doc_ids = rng.sample(range(1000), count)
    return [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(60))))
        for doc_id in doc_ids
    ]


def distinct_sorted_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by id, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
