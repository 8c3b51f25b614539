"""Pre-import audit of delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.ingest.deliveries import HEADER_LINE, parse_lines
from epimart.runtime.scratch import stage
from epimart.tables import RAW_TABLES

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A fingerprint has three words of 15 hex digits each, the most that fit in a positive bigint.
_FINGERPRINT_WORDS = 3
_WORD_DIGITS = 15


def audit_files(lines: DataFrame) -> DataFrame:
    """Count data lines and rejected lines per file, validate headers and detect duplicate files.

    For a duplicate, copy_of is the lowest file_id with the same lines and target table. Files are
    compared by a 180-bit fingerprint that XORs their lines' SHA-256 hashes. XOR is order-independent,
    so no task has to hold an entire file and no pairwise comparison is needed.
    """
    is_header = F.col("line_no") == HEADER_LINE
    header_matches = F.when(is_header, _matches_target_header()).otherwise(False)
    hash_input = F.concat_ws(
        ":", "line_no", F.length("target_table"), "target_table", "line_text"
    )
    digest_words = (
        F.conv(F.substring("digest", 1 + i * _WORD_DIGITS, _WORD_DIGITS), 16, 10).cast(
            "bigint"
        )
        for i in range(_FINGERPRINT_WORDS)
    )
    file_stats = stage(
        parse_lines(lines)
        .withColumn("digest", F.sha2(hash_input, 256))
        .groupBy("file_id")
        .agg(
            F.count_if(~is_header).alias("data_lines"),
            F.count_if(~is_header & F.col("reason").isNotNull()).alias(
                "rejected_lines"
            ),
            F.bool_or(header_matches).alias("header_matches"),
            F.struct(*map(F.bit_xor, digest_words)).alias("fingerprint"),
        )
    )
    originals = stage(
        file_stats.groupBy("fingerprint").agg(F.min("file_id").alias("original"))
    )
    copy_of = F.when(F.col("original") < F.col("file_id"), F.col("original"))
    audited = file_stats.join(originals, "fingerprint").withColumn("copy_of", copy_of)
    return audited.drop("fingerprint", "original")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Return the file_id of every file that duplicates one with a lower file_id."""
    return audit_files(lines).filter("copy_of IS NOT NULL").select("file_id")


def _matches_target_header() -> Column:
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN '{','.join(table.columns)}'" for table in RAW_TABLES
    )
    actual_header = F.regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
    return actual_header.eqNullSafe(F.expr(f"CASE target_table {when_clauses} END"))
