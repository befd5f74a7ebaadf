"""Incremental secret scanning over every historical version of every file.

A file version is identified by the SHA-256 of its text (its *blob*), and a rule by a hash of its definition. The ledger
is a Parquet table of scan results per (blob, rule) pair, including scans with no findings. Each run scans only the
missing pairs and joins the findings back to every path, so copies and unchanged files cost only a hash while the rules
are unchanged. The ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.evaluation import bind_once
from tillhouse.llm import spans
from tillhouse.llm.documents import pack_rows, unpack_rows, text_or_empty
from tillhouse.operators.joins import balanced_join, fits_broadcast
from tillhouse.sources import storage
from tillhouse.sources.scratch import stored, working_tables
from tillhouse.sources.tables import create_empty_df

_LEDGER_SCHEMA = "blob binary, rule string, start long, end long"
_SECRET_TYPE = "struct<kind: string, start: long, end: long>"


@dataclass(frozen=True)
class SecretRule:
    """A regex detection rule that reports matches whose capture `group` has at least `min_length` characters.

    Matches are leftmost and non-overlapping, and a finding spans the whole match. The pattern must not match the empty
    string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever its definition does."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Credential assignments, cloud access key ids and long hex strings, followed by other publicly documented formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("service_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{4,}+@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only table of scan results at `location`, which need not exist yet."""

    spark: SparkSession
    location: str
    rules: Sequence[SecretRule] = RULES

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and add a `secrets` column with the findings in each row's `text`.

        Findings are structs of `kind`, `start` and `end`, sorted by start and then by rule order. Offsets are
        zero-based code points, end exclusive. Other columns, such as path and commit, pass through unchanged, but an
        existing `secrets` column is overwritten. Null text is treated as empty and has no findings. Text is never
        truncated, duplicate rows each get their findings, and empty input gives empty output.
        """
        self.update(file_versions)
        rule_ranks = F.create_map(
            *(
                F.lit(value)
                for rank, rule in enumerate(self.rules)
                for value in (rule.version, rank)
            )
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        finding = F.struct("start", rule_ranks[F.col("rule")].alias("rank"), "end")
        secrets = F.transform(
            F.sort_array(F.collect_set(finding)),
            lambda x: F.struct(kinds[x["rank"]], x["start"], x["end"]).cast(
                _SECRET_TYPE
            ),
        )
        secrets_by_blob = stored(
            self._entries().dropna().groupBy("blob").agg(secrets.alias("secrets")),
            "secrets",
        )
        packed_rows = pack_rows(
            file_versions,
            _blob_hash(),
            F.xxhash64(F.struct("*").cast("string")).alias("path"),
        )
        joined = balanced_join(
            packed_rows, secrets_by_blob, ["blob"], "left", left_id=["path"]
        )
        return unpack_rows(
            joined.withColumn("secrets", F.coalesce("secrets", F.array())), ["secrets"]
        )

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule) pairs missing from the ledger, append the results, and return the number of pairs."""
        scanned_rules = (
            self._entries().groupBy("blob").agg(F.collect_set("rule").alias("scanned"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in self.rules]),
            F.coalesce("scanned", F.array()),
        )
        blobs = file_versions.select(_blob_hash(), text_or_empty().alias("text"))
        with working_tables(self.spark, "secret-scan") as materialize:
            scan_status = (
                blobs.select("blob").distinct().join(scanned_rules, "blob", "left")
            )
            pending = materialize(
                scan_status.select("blob", pending_rules.alias("due")).where(
                    F.size("due") > 0
                )
            )
            n_pairs = pending.agg(F.sum(F.size("due"))).first()[0] or 0
            if n_pairs:
                if fits_broadcast(pending.select("blob")):
                    # A broadcast semi-join keeps already scanned texts out of the shuffle.
                    blobs = blobs.join(
                        F.broadcast(pending.select("blob")), "blob", "left_semi"
                    )
                blobs_to_scan = blobs.dropDuplicates(["blob"]).join(
                    pending.hint("merge"), "blob"
                )
                materialize(_scan_blobs(blobs_to_scan, self.rules)).write.mode(
                    "append"
                ).parquet(self.location)
        return n_pairs

    def _entries(self) -> DataFrame:
        """Read the ledger rows for the current rules. A scan with no findings has a row with null offsets."""
        if not storage.exists(self.spark, self.location):
            return create_empty_df(self.spark, StructType.fromDDL(_LEDGER_SCHEMA))
        entries = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.location)
        return entries.where(F.col("rule").isin([rule.version for rule in self.rules]))


def redacted(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each merged span of secrets with `placeholder`. Text without secrets, including null, is unchanged."""

    def extract_non_secret_parts(characters: Column) -> Column:
        gaps = bind_once(
            spans.merge_spans(secrets),
            lambda merged_spans: spans.gaps(merged_spans, F.size(characters)),
        )
        return F.transform(
            gaps, lambda gap: F.array_join(spans.slice_array(characters, gap), "")
        )

    return F.when(
        F.size(secrets) > 0,
        F.array_join(
            bind_once(F.split(text, ""), extract_non_secret_parts), placeholder
        ),
    ).otherwise(text)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's `due` rules and return ledger rows. Offsets are running sums of gap and match lengths."""
    rule_matches = (
        F.when(F.array_contains("due", rule.version), _find_matches(rule)).otherwise(
            F.array()
        )
        for rule in rules
    )
    matches = blobs.select("blob", F.inline(F.concat(*rule_matches)))
    cumulative_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end",
        F.when(
            F.col("counts"),
            F.sum(F.col("gap") + F.col("length")).over(cumulative_window),
        ),
    )
    ledger_rows = with_offsets.where(F.col("counts") | (F.col("number") == 0))
    return ledger_rows.select(
        "blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return an array of the rule's matches, or a single placeholder entry if there are none.

    Each entry has the match's index (`number`), its `length`, the length of the preceding `gap`, and whether it
    qualifies as a finding (`counts`).
    """

    def build_entry(index: Column, gap: Column, match: Column, group: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (F.length(group) >= max(rule.min_length, 1)).alias("counts"),
        )

    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias("group"),
    )
    entries = F.transform(
        parts, lambda part, i: build_entry(i, part["gap"], part["match"], part["group"])
    )
    empty = F.lit("")
    return F.when(F.col("text").rlike(rule.pattern), entries).otherwise(
        F.array(build_entry(F.lit(0), empty, empty, empty))
    )
