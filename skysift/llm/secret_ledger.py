"""Incremental secret scanning across all file versions, backed by a ledger of scanned content.

A *blob* is a text identified by its SHA-256. The ledger is an append-only Parquet table that
records which rule versions have run on each blob and the offsets of their findings, never the
secret values. A scan processes only the (blob, rule version) pairs missing from the ledger, so
copied, renamed or restored files are not rescanned, and changing a rule reruns only that rule.

Ledger rows are independent. After an interrupted scan, the next one fills in the missing rows.
Concurrent scans may append duplicate rows, which are deduplicated when results are aggregated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skysift.functions.parsing import quoted
from skysift.llm.arrays import iter_text_chunks
from skysift.llm.corpus import (
    compact_partitions,
    scratch_tables,
    materialize,
    sanitize_text,
)
from skysift.llm.secret_rules import RULES, Rule
from skysift.sources.tables import read_table_or_empty

REDACTION_MARKER = "[REDACTED]"

_FINDING_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "rule": pa.string()})
_ENTRY_SCHEMA = pa.schema(
    {
        "blob_id": pa.binary(),
        "rules": pa.list_(pa.string()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


@dataclass(frozen=True)
class SecretLedger:
    """An incremental scanner that applies ``rules`` and records results in a ledger at ``path``."""

    path: str
    rules: Sequence[Rule] = RULES

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger and return ``keys`` and ``findings`` for every input row.

        ``versions`` must have a ``text`` column and the ``keys`` that locate it, such as a path and
        a commit. Duplicate rows and null keys are preserved; null text is treated as empty.
        ``findings`` lists ``kind, start, end`` in code points, sorted by start, then rule order.
        """
        self.update(versions, keys)
        return self._with_findings(versions, keys).select("row.*", "findings")

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        mark: str = REDACTION_MARKER,
    ) -> DataFrame:
        """Scan and return all rows and columns, replacing each merged secret span with ``mark``."""
        self.update(versions, keys)
        redacted = _redact_findings(col("row.text"), col("findings"), mark)
        rows = self._with_findings(versions, versions.columns)
        return rows.select(col("row").withField("text", redacted).alias("row")).select(
            "row.*"
        )

    def update(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Pending blobs are identified by hash. Each is then read from just one of its locations,
        which avoids the skew of shuffling every copy of a common text to the same task.
        """
        spark = versions.sparkSession
        location_hash = xxhash64(*map(quoted, keys)).alias("place")
        blobs = versions.select(
            _blob_id(), location_hash, sanitize_text().alias("text")
        )
        active_rules = lit([rule.version for rule in self.rules]).cast("array<string>")
        with scratch_tables(spark, "secrets") as store:
            pending = store(
                blobs.drop("text")
                .unionByName(
                    self.entries(spark).drop("findings"), allowMissingColumns=True
                )
                .groupBy("blob_id")
                .agg(
                    F.min("place").alias("place"),
                    array_except(active_rules, flatten(collect_set("rules"))).alias(
                        "rules"
                    ),
                )
                .where(col("place").isNotNull() & (size("rules") > 0))
            )
            n_pairs = pending.agg(F.sum(size("rules"))).first()[0] or 0
            if n_pairs:
                scanned = blobs.join(pending, ["blob_id", "place"]).mapInArrow(
                    partial(_scan_blobs, self.rules), from_arrow_schema(_ENTRY_SCHEMA)
                )
                compact_partitions(scanned).write.parquet(self.path, mode="append")
        return n_pairs

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the ledger rows: ``blob_id``, the ``rules`` applied, and their ``findings``."""
        return read_table_or_empty(spark, self.path, from_arrow_schema(_ENTRY_SCHEMA))

    def _with_findings(self, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` as a ``row`` struct, along with the active rules' ``findings``."""
        active_rules = lit([rule.version for rule in self.rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in self.rules]).cast("array<string>")

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding["number"].cast("int")).alias("kind")
            return struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        sorted_findings = sort_array(collect_set(struct("start", "number", "end")))
        findings_by_blob = (
            self.entries(versions.sparkSession)
            .select("blob_id", inline("findings"))
            .withColumn("number", array_position(active_rules, col("rule")))
            .where(col("number") > 0)
            .groupBy("blob_id")
            .agg(transform(sorted_findings, resolve_kind).alias("findings"))
        )
        return (
            versions.select(_blob_id(), struct(*map(quoted, columns)).alias("row"))
            .join(materialize(findings_by_blob, "findings"), "blob_id", "left")
            .select("row", coalesce("findings", array()).alias("findings"))
        )


def _blob_id() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob_id")


def _scan_blobs(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    previous_blob_id = None
    for chunk in iter_text_chunks(batches):
        entries = []
        for blob in chunk.to_pylist():
            # A blob repeats here only when input rows have both duplicate keys and duplicate text.
            if blob["blob_id"] == previous_blob_id:
                continue
            previous_blob_id = blob["blob_id"]
            blob["findings"] = [
                {"start": start, "end": end, "rule": version}
                for version in blob["rules"]
                for start, end in rules_by_version[version].spans(blob["text"])
            ]
            entries.append(blob)
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _redact_findings(text: Column, findings: Column, mark: str) -> Column:
    """Replace each group of overlapping findings with ``mark``. Findings must be sorted by start.

    Spark locates a code point by scanning from the start of the string, so taking a substring per
    finding in Spark would take quadratic time. Only texts with findings are sent to Python.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, batch_findings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_findings.to_pylist())
        redacted = [
            text and mark.join(_split_around_findings(text, spans))
            for text, spans in rows
        ]
        return pa.array(redacted, pa.string())

    return coalesce(
        redact_udf(when(size(findings) > 0, sanitize_text(text)), findings), text
    )


def _split_around_findings(text: str, findings: list[dict]) -> Iterator[str]:
    """Yield the text before, between and after the findings, merging overlapping spans."""
    cursor = 0
    for finding in findings:
        if finding["start"] >= cursor:
            yield text[cursor : finding["start"]]
        cursor = max(cursor, finding["end"])
    yield text[cursor:]
