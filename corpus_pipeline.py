"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact secrets and mix.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input schema. Edge-case rows are handled as described in `tillhouse.llm.documents`, and every stage accepts an
empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import pack_rows, unpack_rows
from tillhouse.llm.mixing import mix_sources, compute_temperature_shares
from tillhouse.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tillhouse.llm.secret_scans import SecretLedger, redacted
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import read_corpus_table, read_training_labels
from tillhouse.sources.scratch import new_scratch_path, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a rule ensemble on the labelled documents and drop every document it classifies as low quality."""
    ensemble = fit_rule_ensemble(docs, read_training_labels(spark, sf_dir))
    scored_df = score_quality(pack_rows(docs, F.col("text")), ensemble, threshold=0.7)
    return unpack_rows(scored_df.where(F.col("predicted") == 1), [])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` where the text changed. No rows are dropped."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    scanned_df = ledger.scan(pack_rows(docs, F.col("text"))).withColumn(
        "text", redacted(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("_row.n_chars")
    )
    updated_row = (
        F.col("_row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return unpack_rows(scanned_df.withColumn("_row", updated_row), [])


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents in training order, rebalancing the sources by upsampling the smaller ones."""
    return mix_sources(docs, compute_temperature_shares(docs)).orderBy("position")


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
