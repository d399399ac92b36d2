"""Incremental secret scanning backed by a ledger of scanned blobs, using only Spark built-ins.

Every file version is content-addressed by the SHA-256 of its text. The ledger records which rule
versions each blob has been scanned with and their findings, so a text is scanned once no matter how
many paths and revisions share it, and only changed rules are rerun. The ledger stores offsets,
never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    first,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tastemesh.llm import documents, spans
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize_with_metrics, scratch_scope
from tastemesh.sources.tables import literal_table

REDACTION_MARKER = "[REDACTED]"

_FINDINGS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string>>"
_LEDGER_ENTRY_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<start: bigint, end: bigint, rule_version: string>>"
)
_BLOB_ID_BYTES = 32


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match is dropped if its capture `group` is shorter
    than `min_length`; otherwise the full match is reported as a finding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic secret patterns: credential assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Secrets in published formats: PEM private keys, JSON web tokens, bearer tokens, passwords inside
# URLs, and tokens with an issuer prefix.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        "(?:-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@"),
    SecretRule(
        "prefixed_token", r"(?:gh[oprsu]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A directory with one immutable table per non-empty scan. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = spark
        self.location = Location(spark, folder)
        self.rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob_id`, with its `rule_versions` and `findings`."""
        paths = [
            f"{self.location}/{name}" for name in self.location.complete_children()
        ]
        if not paths:
            return literal_table(self.spark, [], _LEDGER_ENTRY_SCHEMA)
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*paths)

    def update(self, file_versions: DataFrame) -> int:
        """Scan each `text` with its pending rules and return the number of (blob, rule) pairs."""
        blobs = file_versions.select(
            _blob_id("text"), coalesce("text", lit("")).alias("text")
        )
        with scratch_scope(self.spark):
            pending, (n_blobs, n_pairs) = materialize_with_metrics(
                self._pending(blobs),
                "pending_blobs",
                "count(*)",
                "sum(size(rule_versions))",
            )
            if n_blobs * _BLOB_ID_BYTES <= documents.MAX_BROADCAST_BYTES:
                blobs = blobs.join(
                    broadcast(pending.select("blob_id")), "blob_id", "left_semi"
                )
            if n_blobs:
                blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(
                    pending, "blob_id"
                )
                scan_location = self.location / f"{len(self.location.children()):09d}"
                scan_location.publish_table(_scan_blobs(blobs_to_scan, self.rules))
        return n_pairs

    def find(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row with the `findings` in its `text`.

        A finding has a `start` and an exclusive `end` in code points, and a `kind`. Findings are
        sorted by start, with ties broken by rule order. Texts are scanned in full, and a null or
        empty text has no findings. Other columns, such as a path and a revision, pass through
        unchanged, but an existing `findings` column is replaced. Duplicate rows are preserved,
        and empty input yields empty output.
        """
        with_findings = self._with_findings(
            documents.wrap_document(file_versions.drop("findings"))
        )
        return with_findings.select("document.*", "findings")

    def redact(
        self, file_versions: DataFrame, marker: str = REDACTION_MARKER
    ) -> DataFrame:
        """Replace the secrets that `find` reports with `marker`, updating `n_chars` if present."""
        with_findings = self._with_findings(documents.wrap_document(file_versions))
        with_spans = with_findings.withColumn(
            "spans", spans.merge_overlapping(col("findings"))
        )
        redacted = spans.replace_spans(col("document.text"), col("spans"), marker)
        return documents.unwrap_document(with_spans, redacted)

    def _pending(self, blobs: DataFrame) -> DataFrame:
        """Return each blob that still needs scanning, with the `rule_versions` not yet applied."""
        applied_versions = flatten(collect_list("rule_versions")).alias("done")
        scanned = self.entries().groupBy("blob_id").agg(applied_versions)
        missing = coalesce(array_except(self._versions, "done"), self._versions)
        joined = blobs.select("blob_id").distinct().join(scanned, "blob_id", "left")
        return joined.select("blob_id", missing.alias("rule_versions")).filter(
            size(missing) > 0
        )

    def _with_findings(self, wrapped: DataFrame) -> DataFrame:
        self.update(wrapped.select("document.text"))
        all_findings = self.entries().select("blob_id", inline("findings"))
        rule_no = array_position(self._versions, col("rule_version")).cast("int")
        kind = element_at(lit([rule.kind for rule in self.rules]), col("rule_no"))
        active_findings = all_findings.withColumn("rule_no", rule_no).filter(
            "rule_no > 0"
        )
        sorted_findings = sort_array(
            collect_list(struct("start", "rule_no", "end", "kind"))
        )
        findings = transform(
            sorted_findings, lambda finding: finding.dropFields("rule_no")
        )
        with_kind = active_findings.withColumn("kind", kind)
        by_blob = with_kind.groupBy("blob_id").agg(findings.alias("findings"))
        lookup = documents.broadcast_if_small(
            by_blob, f"{_BLOB_ID_BYTES} + 32 * size(findings)"
        )
        with_blob_id = wrapped.select("document", _blob_id("document.text"))
        joined = with_blob_id.join(lookup, "blob_id", "left")
        return joined.withColumn(
            "findings", coalesce("findings", array().cast(_FINDINGS_SCHEMA))
        )


def _blob_id(text_col: str) -> Column:
    return unhex(sha2(coalesce(text_col, lit("")), 256)).alias("blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan `blob_id, text, rule_versions` rows and return their ledger entries.

    A match's end offset is the running sum of `step`. The input is already partitioned by blob, so
    the window and the aggregation need no further shuffle.
    """
    matches = posexplode_outer(concat(*map(_matches, rules))).alias("match_no", "match")
    exploded = blobs.select("blob_id", "rule_versions", matches).select("*", "match.*")
    window = Window.partitionBy("blob_id", "rule_version").orderBy("match_no")
    with_offsets = exploded.withColumn("end", F.sum("step").over(window))
    finding = expr(
        "if(passes, struct(`end` - length AS start, `end`, rule_version), NULL)"
    )
    return with_offsets.groupBy("blob_id").agg(
        first("rule_versions").alias("rule_versions"),
        collect_list(finding).alias("findings"),
    )


def _matches(rule: SecretRule) -> Column:
    """Return an array with one struct per match of the rule.

    Each has the `rule_version`, the match `length`, the `step` from the previous match's end to
    its own, and whether it `passes` the minimum length check.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    match_structs = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: struct(
            lit(rule.version).alias("rule_version"),
            length(part["whole"]).alias("length"),
            (length(part["gap"]) + length(part["whole"])).alias("step"),
            (length(part["value"]) >= rule.min_length).alias("passes"),
        ),
    )
    applies = array_contains("rule_versions", rule.version) & regexp_like(
        "text", pattern
    )
    return when(applies, match_structs).otherwise(array())
