"""WARC archives that are byte-identical for the same input pages, regardless of input partitioning.

Pages are range-partitioned into shards and sorted by id. Each shard's records are compressed individually and written
to rolling files of bounded compressed size, committed by a manifest. Payloads are shuffled once and deduplicated.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    floor,
    length,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import bounded_slices
from tallylake.llm.frames import broadcast_if_small, text_or_empty
from tallylake.llm.id_ranges import compute_id_ranges
from tallylake.llm.shard_files import (
    AtomicShardFile,
    commit_files,
    read_files,
    read_manifest,
    require_uncommitted,
)
from tallylake.llm.warc_records import (
    build_info_record,
    parse_page_record,
    build_page_record,
    read_records,
)
from tallylake.storage import materialize

HEADER_BYTES = 600
READ_BATCH_BYTES = 4 * 2**20
GZIP_CONTAINER = 16 + zlib.MAX_WBITS

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """``captured_at`` is every record's timestamp (UTC if naive). ``shards`` defaults to a count based on input size."""

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    file_bytes: int = 128 * 2**20
    min_revisit_bytes: int = 100
    compression_level: int = 6
    shards: int | None = None

    @property
    def date(self) -> str:
        utc_time = (
            self.captured_at.astimezone(UTC)
            if self.captured_at.tzinfo
            else self.captured_at
        )
        return utc_time.strftime("%Y-%m-%dT%H:%M:%SZ")


def _find_duplicate_payloads(digests: DataFrame) -> DataFrame:
    """Return ``page_id``, ``digest`` and the ``original`` page for each page whose payload occurs more than once."""
    first_page = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ).dropFields("unnamed")
    originals = materialize(
        digests.groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    originals_lookup = broadcast_if_small(
        originals, floor(octet_length("original.url") / 64)
    )
    return (
        digests.join(originals_lookup, "digest")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _build_sorted_records(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    digests = materialize(
        payloads.select("page_id", "url", "digest", length("payload").alias("length"))
    )
    duplicates = _find_duplicate_payloads(
        digests.where(col("length") >= settings.min_revisit_bytes)
    )
    ranges = compute_id_ranges(
        digests.withColumn("bytes", col("length") + HEADER_BYTES),
        "page_id",
        settings.shards,
    )

    # Union in the duplicate marker rows and sort each just before its page to avoid joining the payloads.
    page_key = ["shard", "page_id", "digest"]
    order_cols = ["is_page", "url"]
    window = (
        Window.partitionBy(*page_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_original = col("original.page_id").eqNullSafe(col("page_id")) & (
        col("copy") == 1
    )
    return (
        ranges.deal(
            payloads.unionByName(duplicates, allowMissingColumns=True), "page_id"
        )
        .withColumn("is_page", col("payload").isNotNull())
        .withColumns(
            {
                "original": first("original").over(window),
                "copy": count_if("is_page").over(window),
            }
        )
        .sortWithinPartitions(*page_key, *order_cols)
        .where("is_page")
        .withColumn("original", when(~is_original, col("original")))
    )


def _write_shard(
    settings: ArchiveSettings, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    date = settings.date

    def compress_record(record: bytes) -> bytes:
        return zlib.compress(record, settings.compression_level, GZIP_CONTAINER)

    pages = (
        page
        for batch in batches
        for chunk in bounded_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    gzip_members = (
        (page, compress_record(build_page_record(page, date))) for page in pages
    )
    page, data = next(gzip_members, (None, b""))
    for file_index in count():
        if page is None:
            return
        record_count = revisit_count = 0
        with AtomicShardFile(
            folder, f"pages-{page['shard']:06}-{file_index:06}.warc.gz"
        ) as file:
            file.write(compress_record(build_info_record(file.name, date)))
            while page is not None and (
                not record_count or file.size + len(data) <= settings.file_bytes
            ):
                file.write(data)
                record_count += 1
                revisit_count += page["original"] is not None
                page, data = next(gzip_members, (None, b""))
        yield file.manifest_row(records=record_count, revisits=revisit_count)


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one WARC record per row and return the manifest. Fail if the folder already has a manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` (ties
    broken by URL) becomes a response record and all others, including duplicate rows, become revisit records. A page
    with a null id is written without one, and is the original only if no page with an id has the same payload.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace in a URL is
    percent-encoded. A record larger than ``file_bytes`` is written to its own file. Empty input produces an empty
    manifest. Extra columns are ignored.
    """
    require_uncommitted(pages.sparkSession, folder)
    records = _build_sorted_records(pages, settings)
    return commit_files(
        records,
        folder,
        partial(_write_shard, settings),
        "records bigint, revisits bigint",
    )


def _read_archive(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    pages, batch_bytes = [], 0
    for fields, block in read_records(gzip.GzipFile(fileobj=stream, mode="rb")):
        if fields["WARC-Type"] != "warcinfo":
            pages.append(parse_page_record(fields, block) | {"file": entry["file"]})
            batch_bytes += HEADER_BYTES + len(block)
        if batch_bytes >= READ_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)
            pages, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of a committed folder as ``RECORD_SCHEMA`` rows, verifying every block's digest.

    A revisit has the size and digest of the full payload, a null ``payload``, and the response's id in ``refers_to``.
    """
    return read_files(
        read_manifest(spark, folder),
        folder,
        _read_archive,
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )
