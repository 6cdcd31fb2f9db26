"""Secret scanning with a ledger of text versions.

Texts are addressed by their content.  A ledger holds, for every version of a
text and every version of the rules, what was found.  A run scans only the
pairs that the ledger lacks, each text once however many documents share it,
and joins the findings back to all documents.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import whole_text
from regrank.session import work_folder
from regrank.sources.tables import read_table

# Kinds in report order: pattern (ASCII letters only where case is ignored), the
# group whose length counts, and its least length.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# A text without any of these, in small letters, holds no match of the kind.
_HINTS = {"assign": ("passw", "secret", "token", "api"), "access": ("akia",)}
# Runs shorter than the least length can be skipped here: a match is always a whole run.
_FAST = {"hex": r"[0-9a-f]{16,}"}

LEDGER = "blob binary, rule_version string, n_assign long, n_access long, n_hex long, spans string"


def rule_version() -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def _patterns() -> list[tuple[str, re.Pattern, int, int]]:
    return [(kind, re.compile(_FAST.get(kind, p), re.ASCII), group, least) for kind, (p, group, least) in RULES.items()]


def find_secrets(text: str, patterns=None) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by kind in report order."""
    found, small = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(patterns or _patterns()):
        if kind in _HINTS and not any(h in small for h in _HINTS[kind]):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scan(version: str):
    def run(batches):
        patterns = _patterns()
        for b in batches:
            rows = []
            for blob, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                found = find_secrets(text, patterns)
                kinds = [kind for _, _, kind in found]
                rows.append((blob, version, *[kinds.count(k) for k in RULES],
                             ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)))
            kinds = [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                names=["blob", "rule_version", "n_assign", "n_access", "n_hex", "spans"])
    return run


def blob_id(text: str = "text"):
    """Address of a text: the SHA-256 of its UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(whole_text(text).cast("binary"), 256))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (see ``LEDGER``) of the texts that ``ledger`` lacks under the present rules.

    Append them to the ledger table; the next run then skips those texts.
    """
    blobs = docs.select(blob_id().alias("blob"), whole_text().alias("text")).dropDuplicates(["blob"])
    version = rule_version()
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == version), "blob", "left_anti")
    return blobs.mapInArrow(_scan(version), LEDGER)


def findings_of(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """The findings of every row of ``docs``, as doc_id and the ledger's columns; a text scanned twice counts once."""
    present = ledger.where(F.col("rule_version") == rule_version()).dropDuplicates(["blob"])
    return docs.select("doc_id", blob_id().alias("blob")).join(present, "blob")


def scan_with_ledger(docs: DataFrame, path: str) -> DataFrame:
    """The findings of every row of ``docs``; texts new to the ledger stored at ``path`` are scanned and added to it.

    The ledger is a Parquet table that the first run starts.  One run at a time may add to it.
    """
    spark = docs.sparkSession
    # an append of no rows makes the table readable before its first run
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    scan_unseen(docs, spark.read.schema(LEDGER).parquet(path)).write.mode("append").parquet(path)
    return findings_of(docs, spark.read.schema(LEDGER).parquet(path))


def document_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document, with their places.

    Only texts that the ledger at the path ``ledger`` lacks are scanned; without a path, a new one is started.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_with_ledger(docs, ledger or work_folder(spark, "secret-ledger"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")
