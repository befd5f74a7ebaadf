"""Load recursive file listings and raw JSON file contents as DataFrames.

Spark's built-in readers skip empty files and names starting with a dot or underscore, and list all files on one
machine. Here, listing and reading are distributed across tasks using Arrow file systems, and no files are hidden.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.text import ends_with_any
from tillhouse.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, record
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import storage
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import create_empty_df

_ENTRY_SCHEMA = record(
    path=STRING, is_directory=BOOLEAN, content_length=LONG, modified_at=TIMESTAMP
)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _make_filesystem_factory(
    spark: SparkSession, folder: str
) -> Callable[[], fs.FileSystem]:
    """Return a factory that tasks call to create an Arrow file system rooted at `folder`.

    The factory and its callers are closures, so they are pickled by value and run on executors without this package.
    """
    scheme, path = storage.qualify_path(spark, folder).split(":", 1)
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    return lambda: fs.SubTreeFileSystem(*reversed(fs.FileSystem.from_uri(uri)))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their relative `path`, `is_directory`, `content_length` and `modified_at`.

    The traversal is breadth-first, with each level's folders distributed across tasks. A missing folder yields no rows.
    """
    create_file_system = _make_filesystem_factory(spark, folder)
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = create_file_system()
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = file_system.get_file_info(fs.FileSelector(parent))
            entries = [
                (info.path, info.type == fs.FileType.Directory, info.size, info.mtime)
                for info in file_infos
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(arrow_schema))
            )

    files = create_empty_df(spark, _ENTRY_SCHEMA)
    parents = spark.range(int(storage.exists(spark, folder))).select(
        F.lit("").alias("path")
    )
    while parent_count := parents.count():
        repartitioned = parents.repartition(
            min(parent_count, get_shuffle_partitions(spark)), "path"
        )
        children = checkpoint_to_scratch(
            repartitioned.mapInArrow(list_children, _ENTRY_SCHEMA)
        )
        files = files.union(children.where("NOT is_directory"))
        parents = children.where("is_directory")
    return files


def read_json_files(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = (".json",)
) -> DataFrame:
    """Recursively read files matching `suffixes`, returning `path`, `uploaded_at` and decompressed `content`."""
    create_file_system = _make_filesystem_factory(spark, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = create_file_system()
        for file in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            with file_system.open_input_stream(file["path"][0].as_py()) as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    matching_files = (
        list_files(spark, folder)
        .where(ends_with_any("path", suffixes))
        .select("path", "modified_at")
    )
    repartitioned = matching_files.repartition(get_shuffle_partitions(spark), "path")
    files = repartitioned.mapInArrow(
        read_contents, "path string, modified_at timestamp, content binary"
    )
    return files.select(
        "path",
        F.col("modified_at").alias("uploaded_at"),
        F.col("content").cast("string"),
    )


def list_lake(
    spark: SparkSession, layers: Mapping[str, str], listing_id: int = 0
) -> DataFrame:
    """List the files in each layer's folder, using the schema of the `lake_listings` table.

    Paths in `lake_listings` start with the table folder. If a layer is itself a single partitioned table, like Silver,
    its paths are prefixed with the layer name instead.
    """
    starts_with_partition = F.substring_index("path", "/", 1).contains("=")
    listings = [
        list_files(spark, folder).select(
            F.lit(listing_id).cast("long").alias("listing_id"),
            F.lit(layer).alias("layer"),
            F.concat_ws("/", F.when(starts_with_partition, layer), "path").alias(
                "path"
            ),
            "is_directory",
            "content_length",
            "modified_at",
        )
        for layer, folder in layers.items()
    ]
    return reduce(DataFrame.unionByName, listings)
