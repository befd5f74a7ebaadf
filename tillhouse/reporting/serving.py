"""Load the Gold tables into the typed serving tables that dashboards query."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from tillhouse.lake.gold import COUNTRY_SUMMARY, GOLD_TABLES, GoldTable, read_gold
from tillhouse.schemas import STRING
from tillhouse.sources.databases import Database
from tillhouse.sources.parallel import run_in_parallel
from tillhouse.sources.tables import overwrite

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadResult:
    """Result of refreshing one serving table. A table without Gold files is not replaced."""

    table: str
    replaced: bool
    rows_loaded: int = 0
    rows_set_aside: int = 0


def max_key_length(table: GoldTable) -> int:
    """Return the serving table's maximum key length, in characters."""
    return 10 if table == COUNTRY_SUMMARY else 100


def serving_schema(table: GoldTable) -> StructType:
    """Return the Gold table's schema, with a string key converted to a length-limited VARCHAR."""
    key, *measures = table.schema.fields
    key_type = (
        VarcharType(max_key_length(table)) if key.dataType == STRING else key.dataType
    )
    return StructType([StructField(key.name, key_type), *measures])


def refresh_serving(
    spark: SparkSession, gold_path: str, database: Database, reject_path: str
) -> list[TableLoadResult]:
    """Overwrite each serving table from its Gold table, creating the tables if needed.

    A table whose Gold files are missing keeps its rows, since stale data is preferable to an empty dashboard.
    Rows whose key is too long are quarantined under `reject_path` rather than truncated.
    """
    for table in GOLD_TABLES:
        database.create_if_absent(table.name, serving_schema(table))
    results = run_in_parallel(
        spark,
        lambda table: _load_table(spark, gold_path, table, database, reject_path),
        GOLD_TABLES,
    )
    for result in results:
        is_complete = result.replaced and not result.rows_set_aside
        log.log(logging.INFO if is_complete else logging.WARNING, "Serving: %s", result)
    return results


def _load_table(
    spark: SparkSession,
    gold_path: str,
    table: GoldTable,
    database: Database,
    reject_path: str,
) -> TableLoadResult:
    gold_df = read_gold(spark, gold_path, table)
    if gold_df is None:
        return TableLoadResult(table.name, replaced=False)
    key_length = F.coalesce(F.length(F.col(table.key).cast("string")), F.lit(0))
    is_too_long = key_length > max_key_length(table)
    observation = Observation()
    observed_df = gold_df.observe(
        observation,
        F.count_if(~is_too_long).alias("rows_loaded"),
        F.count_if(is_too_long).alias("rows_set_aside"),
    )
    overwrite(observed_df.where(is_too_long), f"{reject_path}/{table.name}")
    database.replace_rows(table.name, gold_df.where(~is_too_long))
    return TableLoadResult(table.name, replaced=True, **observation.get)
