"""Read and write WARC archives, deduplicating larger payloads on write."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epimart.llm.batches import iter_chunks
from epimart.llm.columns import text_or_empty
from epimart.llm.staging import stage_and_free_shuffle
from epimart.llm.warc_format import (
    Record,
    build_compressed_record,
    build_message,
    parse_headers,
    parse_records,
)
from epimart.runtime.files import Folder
from epimart.runtime.scratch import create_scratch_folder

RESPONSE, REVISIT = "response", "revisit"

# The WARC profile for a revisit whose payload is identical to another record's.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE_NAMES = "*.{warc,warc.gz}"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGE_IN_RECORD_ID = re.compile(r"<urn:page:(-?\d+):")
_RECORDS_PER_BATCH = 512

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, min_dedup_bytes: int = 100, compression: int = 1
) -> int:
    """Write one record per page to a folder with no existing archives, and return the record count.

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the smallest
    page_id becomes the response and the others become revisits of it. Each task writes one temporary
    file and renames it on completion, so task retries are idempotent.

    Null html becomes an empty payload, a null url is omitted, and a null page_id sorts last. Spaces
    and control characters in a url are percent-encoded. The date comes from the optional fetched_at
    timestamp column and defaults to the Unix epoch. Duplicate rows produce duplicate records, extra
    columns are ignored, and empty input writes no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(_ARCHIVE_NAMES):
        raise FileExistsError(f"{folder} holds archives already")
    fetched_at = F.col("fetched_at") if "fetched_at" in pages.columns else F.lit(None)
    epoch_seconds = F.coalesce(
        F.unix_seconds(fetched_at.try_cast("timestamp")), F.lit(0)
    )
    fetched_at_utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        text_or_empty("html").cast("binary").alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    capture_hash = F.md5(F.concat_ws(" ", "date", "digest", "url"))
    record_id = F.concat(
        F.lit("<urn:page:"),
        text_or_empty("page_id"),
        F.lit(":"),
        capture_hash,
        F.lit(">"),
    )
    captures = normalized_pages.withColumn("record_id", record_id)

    with create_scratch_folder(pages.sparkSession) as scratch:
        dedup_candidates = stage_and_free_shuffle(
            captures.where(F.length("text") >= min_dedup_bytes).drop("text"), scratch
        )
        first_capture = F.min(
            F.struct(
                F.isnull("page_id").alias("unnumbered"),
                "page_id",
                "record_id",
                "url",
                "date",
            )
        )
        payload_groups = dedup_candidates.groupBy("digest").agg(
            first_capture.alias("original"), F.count("*").alias("captures")
        )
        originals = stage_and_free_shuffle(
            payload_groups.where("captures > 1"), scratch
        )
        duplicates = dedup_candidates.join(originals, "digest").where(
            "record_id != original.record_id"
        )
        revisits = stage_and_free_shuffle(
            duplicates.select("record_id", "original").distinct(), scratch
        )
        write_partition = partial(
            _write_archive, folder=target.uri(), compression=compression
        )
        record_counts = captures.join(revisits, "record_id", "left").mapInArrow(
            write_partition, "records bigint"
        )
        return (
            stage_and_free_shuffle(record_counts, scratch)
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records from all .warc and .warc.gz files in a folder.

    Each task holds one file in memory at a time. A response's size and SHA-256 digest are computed
    from the bytes read. A mismatch with its declared digest fails the job, as does a corrupt file.
    A revisit has its declared size and digest and a null payload. page_id and refers_to are null
    in archives from other writers.

    Returns:
        page_id, url, date, record_type, refers_to, payload_bytes, payload_digest; the record's
        location as archive, offset and length; and payload if `with_payload` is set.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _parse_capture(record, path.as_py(), with_payload)
            for batch in batches
            for path, content in zip(batch["path"], batch["content"])
            for record in parse_records(content.as_py())
            if record.fields.get("warc-type") in (RESPONSE, REVISIT)
        )
        while batch_rows := list(islice(captures, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter=_ARCHIVE_NAMES).select(
        "path", "content"
    )
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records if with_payload else records.drop("payload")


def restore_pages(records: DataFrame) -> DataFrame:
    """Return page_id, url and html for every record, resolving each revisit's payload from its response."""
    responses = records.where(F.col("record_type") == RESPONSE).select(
        "payload_digest", "payload"
    )
    payloads = stage_and_free_shuffle(responses.dropDuplicates(["payload_digest"]))
    restored = records.drop("payload").join(payloads, "payload_digest", "left")
    return restored.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, compression: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for chunk in iter_chunks(batches) for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, root = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    filesystem.create_dir(root)
    temp_path = f"{root}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record_count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_build_page_record(page, compression))
    filesystem.move(
        temp_path, f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _build_page_record(page: dict, compression: int) -> bytes:
    original, payload = page["original"], page["text"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return build_compressed_record(
        fields,
        build_message("HTTP/1.1 200 OK", headers, b"" if original else payload),
        compression,
    )


def _escape_url(url: str | None) -> str | None:
    return url and _INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), url)


def _parse_capture(record: Record, archive_path: str, with_payload: bool) -> dict:
    fields, (headers, body_start) = record.fields, parse_headers(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == RESPONSE:
        payload = record.block[body_start:]
        declared_value = digest
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            algorithm == "sha256"
            and len(declared_value) == len(digest)
            and declared_value.lower() != digest
        ):
            raise ValueError(
                f"The record at byte {record.offset} of {archive_path} does not match its digest"
            )
    else:
        declared_value = headers.get("content-length", "")
        payload = None
        size = int(declared_value) if declared_value.isdecimal() else None
    return {
        "page_id": _parse_page_id(fields.get("warc-record-id", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "archive": archive_path,
        "offset": record.offset,
        "length": record.length,
        "payload": payload if with_payload else None,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_IN_RECORD_ID.match(record_id)
    return match and int(match[1])
