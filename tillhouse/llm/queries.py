"""Queries that run each operator with production settings on a data directory and return one verifiable row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.llm import chat_format, mixing, quality_rules, rule_ensemble, spans
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.secret_scans import SecretLedger
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.tables import is_held_out, read_corpus_table, read_training_labels
from tillhouse.sources.scratch import new_scratch_path

_BASE_SECRET_KINDS = ("assign", "access", "hex")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for the three base secret kinds, plus the spans of all secrets."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(formatted, ",")

    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and the text under the loss mask as parsed back from the output."""
    replies = F.array_join(
        chat_format.extract_masked_texts(F.col("formatted"), F.col("loss_mask_bytes")),
        "",
    )
    chats = chat_format.format_chats(conversations).withColumn(
        "replies", evaluate_once(replies)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chats.withColumn(
        "turns", evaluate_once(chat_format.parse_chat(F.col("formatted")))
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped_turns",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the removals per document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        spans.total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a temperature-balanced source mix that upsamples smaller sources as needed."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(documents, mixing.compute_temperature_shares(documents))
    return mixed.select("doc_id", "source", *mixing.PLACEMENT_COLUMNS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the labels of the 25% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ensemble = rule_ensemble.fit_rule_ensemble(
        documents, read_training_labels(spark, data_dir)
    )
    scored = rule_ensemble.score_quality(documents, ensemble, threshold=0.7)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word sequences, keeping each only in its first document, and summarize the removals per document."""
    return remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_words",
        spans.total_length(F.col("removed")).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        spans.total_length(F.col("overlaps")).alias("n_overlap_words"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity, language-specific perplexity bounds and `kept` flag."""
    return quality_rules.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
