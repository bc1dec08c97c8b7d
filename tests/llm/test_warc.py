import gzip
import hashlib
import io
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tallylake.llm.id_ranges import compute_id_ranges
from tallylake.llm.shard_files import AtomicShardFile, commit_files
from tallylake.llm.warc import ArchiveSettings, read_archives, write_archives
from tallylake.llm.warc_records import read_records
from tests.llm.corpus import (
    pages,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings

SMALL_FILES = ArchiveSettings(file_bytes=6000, shards=4)
# Synthetic pages; a third of them share the same payload.
ROWS = [
    (n, f"https://example.org/{n}", generate_sentence(1 if n % 3 == 1 else n, 100))
    for n in range(120)
]


def archives(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def records(data):
    return list(read_records(io.BytesIO(gzip.decompress(data))))


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archives")
    return (
        folder,
        write_archives(pages(spark, ROWS), str(folder), SMALL_FILES).collect(),
    )


def test_round_trip(spark, written):
    actual = collect_sorted_tuples(
        read_archives(spark, str(written[0])),
        "page_id",
        "url",
        "refers_to",
        "payload",
        "payload_digest",
    )
    assert actual == [
        (
            n,
            url,
            *((1, None) if n % 3 == 1 and n > 1 else (None, html.encode())),
            hashlib.sha256(html.encode()).hexdigest(),
        )
        for n, url, html in ROWS
    ]


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(written):
    folder, manifest = written
    files = archives(folder)
    assert len({name.split("-")[1] for name in files}) == 4 < len(files)
    assert max(map(len, files.values())) <= SMALL_FILES.file_bytes
    assert {row.file: row.file_sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert (
        sum(row.records for row in manifest),
        sum(row.revisits for row in manifest),
    ) == (120, 39)
    assert [
        int(headers["WARC-Page-ID"])
        for data in files.values()
        for headers, _ in records(data)[1:]
    ] == list(range(120))
    assert not list(folder.glob(".*.open"))


def test_each_record_is_a_gzip_member_and_revisits_reference_their_response(written):
    record_headers = []
    for data in archives(written[0]).values():
        while data:
            decompressor = zlib.decompressobj(31)
            [(headers, _)] = read_records(io.BytesIO(decompressor.decompress(data)))
            record_headers.append(headers)
            data = decompressor.unused_data
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers in record_headers}
    assert len(headers_by_id) == len(record_headers)
    for revisit in (
        headers for headers in record_headers if headers["WARC-Type"] == "revisit"
    ):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, written, tmp_path
):
    with settings(spark, TINY_BLOCKS | {"spark.sql.shuffle.partitions": "3"}):
        write_archives(
            pages(spark, ROWS[::-1], partitions=7), str(tmp_path), SMALL_FILES
        )
    assert archives(tmp_path) == archives(written[0])


def test_committed_output_is_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, ROWS[:1]), str(written[0]))


def test_failed_write_is_not_committed_and_can_be_retried(spark, written, tmp_path):
    def fail_mid_write(folder, batches):
        with AtomicShardFile(folder, "pages-999999-000000.warc.gz") as file:
            file.write(b"left over")
        with AtomicShardFile(folder, "half.warc.gz") as file:
            raise OSError("The executor is lost")

    with pytest.raises(Exception, match="executor is lost"):
        commit_files(
            pages(spark, ROWS, partitions=1),
            str(tmp_path),
            fail_mid_write,
            "records bigint",
        )
    assert not list(tmp_path.glob("*half*"))
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    write_archives(pages(spark, ROWS), str(tmp_path), SMALL_FILES)
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path))
    ) == collect_sorted_tuples(read_archives(spark, str(written[0])))


def test_corruption_is_detected(spark, tmp_path):
    write_archives(pages(spark, [(1, "u", "the payload")]), str(tmp_path))
    [(name, data)] = archives(tmp_path).items()
    # The archive is corrupted on purpose.
    with pytest.raises(ValueError, match="digest"):
        records(
            gzip.compress(gzip.decompress(data).replace(b"the payload", b"the PAYLOAD"))
        )
    (tmp_path / name).write_bytes(data[:-1])
    with pytest.raises(PythonException, match="manifest"):
        read_archives(spark, str(tmp_path)).collect()


def test_edge_case_rows(spark, tmp_path):
    # The first synthetic payload mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    at_threshold = "é" * 50
    long_text = generate_sentence(9, 300_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nInjected: yes", fake_boundary),
        (4, "u", "x" * 99),
        (5, "u", "x" * 99),
        (None, "u", at_threshold),
        (6, "u", at_threshold),
        (6, "u", at_threshold),
        (-7, "u", long_text),
    ]
    write_archives(
        with_conflicting_columns(pages(spark, rows)),
        str(tmp_path),
        replace(SMALL_FILES, shards=None),
    )
    actual_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        actual_df,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (-7, "u", "response", None, len(long_text.encode()), long_text.encode()),
        (1, "about:blank", "response", None, 0, b""),
        (2, "about:blank", "response", None, 0, b""),
        (
            3,
            "a%20b%0D%0AInjected:%20yes",
            "response",
            None,
            len(fake_boundary),
            fake_boundary.encode(),
        ),
        (4, "u", "response", None, 99, b"x" * 99),
        (5, "u", "response", None, 99, b"x" * 99),
        (6, "u", "response", None, 100, at_threshold.encode()),
        (6, "u", "revisit", 6, 100, None),
        (None, "u", "revisit", 6, 100, None),
    ]


def test_empty_table(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_ranges_balance_bytes_rather_than_rows(spark):
    sizes_df = spark.range(20_000).selectExpr(
        "id * id AS key", "IF(id < 2000, 900, 100) AS bytes"
    )
    ranges = compute_id_ranges(sizes_df, "key", 5)
    rows = sizes_df.withColumn("shard", ranges.shard_of(col("key"))).collect()
    assert [row.shard for row in rows] == [
        sum(boundary <= row.key for boundary in ranges.cuts) for row in rows
    ]
    bytes_by_shard = Counter()
    for row in rows:
        bytes_by_shard[row.shard] += row.bytes
    assert list(bytes_by_shard.values()) == pytest.approx([720_000] * 5, rel=0.3)
