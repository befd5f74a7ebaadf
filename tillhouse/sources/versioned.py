"""Versioned Parquet tables with atomic, idempotent appends and upserts.

Each version is a regular Spark write to its own folder, so an interrupted job cannot corrupt earlier versions. A
version is committed once its manifest exists. The manifest lists the folders that make up the table at that version.
Concurrent writers are not supported.

The amortized cost of a commit is roughly proportional to its new data. The newest folders are compacted only when
together they are at least twice the size of the oldest among them, which keeps the folder count logarithmic. Large
folders are hash-partitioned on one column, so lookups can prune partitions.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.schemas import BOOLEAN, LONG, record
from tillhouse.sources import storage
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import create_empty_df

DELETED = "_deleted"
# Approximate maximum number of rows in each hash partition of a folder.
ROWS_PER_PART = 2_000_000

_VERSION, _PART = "_version", "hash_part"
_MIN_FOLDERS_TO_COMPACT = 4


class _Folder(NamedTuple):
    step: int
    rows: int
    parts: int


class _VersionedTable:
    """Manages the data folders and manifests of a table with the lookup column `locator`."""

    def __init__(
        self, spark: SparkSession, root: str, stored_schema: StructType, locator: str
    ) -> None:
        self.spark = spark
        self.root = root
        self.locator = locator
        self._stored_schema = stored_schema

    def next_version(self) -> int:
        """Return the number of committed versions. They are contiguous, so binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders whose Parquet files are no longer needed for reads or retries. Keep their manifests."""
        num_versions = self.next_version()
        retained_versions = {
            folder.step
            for folder in self._live(num_versions) + self._live(num_versions - 1)
        }
        return [
            self._location(version)
            for version in range(num_versions)
            if version not in retained_versions
        ]

    def _location(self, version: int) -> str:
        return f"{self.root}/{version:012d}"

    def _manifest(self, version: int) -> str:
        return f"{self._location(version)}/_manifest"

    def _live(self, before: int | None = None) -> list[_Folder]:
        """List the folders of the current snapshot, or of the one preceding version `before`, oldest first."""
        num_versions = (
            self.next_version() if before is None else min(before, self.next_version())
        )
        entries = (
            json.loads(
                storage.read_text_file(self.spark, self._manifest(num_versions - 1))
            )
            if num_versions > 0
            else []
        )
        return [_Folder(*fields) for fields in entries]

    def _part(self, parts: int) -> Column:
        return F.pmod(
            F.xxhash64(
                F.col(self.locator).cast(self._stored_schema[self.locator].dataType)
            ),
            F.lit(parts),
        )

    def _read(
        self, folders: Sequence[_Folder], near: DataFrame | None = None
    ) -> DataFrame:
        """Read the folders. If `near` is given, prune the partitions that cannot contain its `locator` values."""
        reader = self.spark.read.schema(self._stored_schema)
        unpartitioned_paths = [
            self._location(folder.step) for folder in folders if folder.parts == 1
        ]
        dfs = [
            (
                reader.parquet(*unpartitioned_paths)
                if unpartitioned_paths
                else create_empty_df(self.spark, self._stored_schema)
            )
        ]
        partitioned_folders = [folder for folder in folders if folder.parts > 1]
        if partitioned_folders and near is not None:
            # Partition counts are powers of two, so the IDs for the largest count determine those for all the others.
            partition_ids = (
                near.select(
                    self._part(max(folder.parts for folder in partitioned_folders))
                )
                .distinct()
                .collect()
            )
        for folder in partitioned_folders:
            rows = reader.parquet(self._location(folder.step))
            partition_filter = (
                F.lit(True)
                if near is None
                else F.col(_PART).isin(
                    {part % folder.parts for (part,) in partition_ids}
                )
            )
            dfs.append(rows.where(partition_filter).drop(_PART))
        return reduce(DataFrame.union, dfs)

    def _split(self, version: int) -> tuple[list[_Folder], list[_Folder]]:
        """Split the live folders into those to retain unchanged and those to compact into `version`."""
        if version > self.next_version():
            raise ValueError(f"{self.root} lacks the steps before {version}")
        folders = self._live(version)
        for index, oldest in enumerate(
            folders[: max(len(folders) - _MIN_FOLDERS_TO_COMPACT + 1, 0)]
        ):
            if oldest.rows <= sum(folder.rows for folder in folders[index + 1 :]):
                return folders[:index], folders[index:]
        return folders, []

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._stored_schema)
        )

    def _commit(
        self, version: int, rows: DataFrame, retained: Sequence[_Folder]
    ) -> None:
        """Write the data, overwriting any output from a failed attempt, then publish the manifest."""
        with cached(rows):
            row_count = rows.count()
            folder = _Folder(
                version, row_count, 1 << (row_count // ROWS_PER_PART).bit_length()
            )
            if folder.parts > 1:
                partitioned = rows.withColumn(_PART, self._part(folder.parts)).hint(
                    "rebalance", _PART
                )
                writer = partitioned.sortWithinPartitions(
                    _PART, self.locator
                ).write.partitionBy(_PART)
            else:
                writer = (
                    rows.hint("rebalance", self.locator)
                    .sortWithinPartitions(self.locator)
                    .write
                )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._location(version)
            )
        storage.write_text_file(
            self.spark,
            f"{self._manifest(version)}.new",
            json.dumps([*retained, folder]),
        )
        storage.move(
            self.spark, f"{self._manifest(version)}.new", self._manifest(version)
        )


class AppendLog(_VersionedTable):
    """An append-only table. Rewriting the latest version replaces it, so retries are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        locator: str | None = None,
    ) -> None:
        stored_schema = StructType(schema.fields + record(**{_VERSION: LONG}).fields)
        super().__init__(spark, root, stored_schema, locator or schema.names[0])
        self.columns = schema.fieldNames()

    def write(self, number: int, rows: DataFrame) -> DataFrame:
        """Write the rows as version `number` and read them back."""
        if number < self.next_version() - 1:
            raise ValueError(f"{self.root} is past entry {number}")
        retained, to_compact = self._split(number)
        self._commit(
            number,
            self._typed(rows.withColumn(_VERSION, F.lit(number))).union(
                self._read(to_compact)
            ),
            retained,
        )
        return (
            self._read(self._live()[-1:])
            .where(F.col(_VERSION) == number)
            .select(*self.columns)
        )

    def write_unseen(self, number: int, rows: DataFrame) -> DataFrame:
        """Write the distinct rows that are not in any earlier version and read them back.

        A small batch is broadcast to find its matches among the existing rows, which avoids shuffling the log.
        """
        incoming = rows.select(*self.columns).distinct()
        if number == 0:
            return self.write(number, incoming)
        with cached(incoming):
            existing = self._read(self._live(number), near=incoming).select(
                *self.columns
            )
            if fits_broadcast(incoming):
                existing = filter_by_keys(existing, F.broadcast(incoming), "left_semi")
            return self.write(number, filter_by_keys(incoming, existing, "left_anti"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all committed versions, or only of those preceding version `before`."""
        return self._read(self._live(before)).select(*self.columns)

    def read_days(self, days: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose `locator` date is in the single-column DataFrame `days`, using predicate pushdown."""
        # Collect dates as strings, because Python and Java support a narrower date range than Spark.
        dates = days.distinct().select(F.col(days.columns[0]).cast("string")).collect()
        literals = ", ".join(f"DATE '{day}'" for (day,) in dates)
        rows = self._read(self._live(before), near=days.toDF(self.locator))
        return rows.where(f"{self.locator} IN ({literals or 'NULL'})").select(
            *self.columns
        )


class KeyedTable(_VersionedTable):
    """A table with one row per key that applies upserts and deletes atomically.

    The first key column is the lookup column.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        stored_schema = StructType(
            schema.fields + record(**{_VERSION: LONG, DELETED: BOOLEAN}).fields
        )
        super().__init__(spark, root, stored_schema, keys[0])
        self.columns = schema.fieldNames()
        self.keys = tuple(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`.

        Excluding the oldest folder from the latest-per-key deduplication requires scanning the others twice, so it
        is excluded only when it holds most of the rows.
        """
        folders = self._live(before)
        if len(folders) <= 1:
            rows = self._read(folders)
        elif folders[0].rows <= sum(folder.rows for folder in folders[1:]):
            rows = self._newest(self._read(folders))
        else:
            changes = self._newest(self._read(folders[1:]))
            rows = changes.union(
                filter_by_keys(
                    self._read(folders[:1]), changes.select(*self.keys), "left_anti"
                )
            )
        return rows.where(~F.col(DELETED)).select(*self.columns)

    def read_for_update(
        self, lookup_keys: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Read a superset of the rows that match `lookup_keys`.

        `lookup_keys` must be stored or cached, and must contain the first key column; the others are optional.
        Partitions that cannot match are pruned. If the keys are small enough to broadcast, the remaining
        non-matching rows are filtered out before any shuffle.
        """
        folders = self._live(before)
        rows = self._read(folders, near=lookup_keys)
        if folders and fits_broadcast(lookup_keys):
            rows = filter_by_keys(rows, F.broadcast(lookup_keys), "left_semi")
        return (
            (self._newest(rows) if len(folders) > 1 else rows)
            .where(~F.col(DELETED))
            .select(*self.columns)
        )

    def with_stored(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Add a `stored` struct column holding the existing row for each key, or null if there is none.

        `rows` must be cached and have unique, non-null keys.
        """
        existing = self.read_for_update(rows.select(*self.keys), before)
        return rows.join(
            existing.select(*self.keys, F.struct("*").alias("stored")),
            list(self.keys),
            "left",
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> bool:
        """Upsert `changes`, one row per key, deleting the rows whose optional `DELETED` column is true.

        Returns False without writing if `version` is already the latest committed version, as in a retried batch.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version == next_version - 1:
            return False
        if version < next_version:
            raise ValueError(f"{self.root} is past version {version}")

        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        rows = self._typed(
            changes.withColumns({_VERSION: F.lit(version), DELETED: is_deleted})
        )
        retained, to_compact = self._split(version)
        if to_compact:
            rows = self._newest(rows.union(self._read(to_compact)))
        # Keep tombstones for as long as an older folder may still contain the deleted rows.
        self._commit(
            version, rows if retained else rows.where(~F.col(DELETED)), retained
        )
        return True

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.keys, [_VERSION])


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `rows` with a null-safe semi or anti join on the columns of `keys`."""
    join_conditions = [
        F.col(f"row.{name}").eqNullSafe(F.col(f"key.{name}")) for name in keys.columns
    ]
    return rows.alias("row").join(keys.alias("key"), join_conditions, how)
