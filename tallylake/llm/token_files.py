"""Read and write token ids as compact binary files, sorted by ascending ``doc_id``.

Each shard is one file with the following layout. All numbers are little-endian:

    Simple-8b blocks of the concatenated token ids; blocks may span documents
    one ``simple8b.BLOCK_DTYPE`` entry per block
    one ``DOCUMENT_DTYPE`` entry per document
    one ``TRAILER_DTYPE`` record

The id at position p is in block ``p // BLOCK_IDS``, so any range can be read without decoding the whole file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length

from tallylake.llm.batches import bounded_slices
from tallylake.llm.frames import text_or_empty, valid_text
from tallylake.llm.id_ranges import compute_id_ranges
from tallylake.llm.shard_files import (
    AtomicShardFile,
    commit_files,
    read_files,
    read_manifest,
    require_uncommitted,
)
from tallylake.llm.simple8b import BLOCK_DTYPE, BLOCK_IDS, WORD_DTYPE, decode, encode
from tallylake.llm.tokenizing import TextEncoder
from tallylake.storage import materialize

MAGIC = b"S8BIDS01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
TRAILER_DTYPE = np.dtype(
    [("blocks", "<i8"), ("documents", "<i8"), ("escape_bytes", "<i8"), ("magic", "S8")]
)

TEXT_SLICE_BYTES = 4 * 2**20
CHUNK_IDS = 256 * BLOCK_IDS


class TokenFileWriter:
    """Streaming token file writer that buffers one chunk of ids plus the block and document indexes."""

    def __init__(self, file: AtomicShardFile, largest_id: int) -> None:
        self._file = file
        self._pending = np.zeros(0, "<u2" if largest_id < 2**16 else "<u4")
        self._blocks = [np.zeros(0, BLOCK_DTYPE)]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        documents = np.zeros(len(lengths), DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["n_tokens"] = lengths
        self._documents.append(documents)
        self._pending = np.concatenate(
            [self._pending, token_ids.astype(self._pending.dtype)]
        )
        while len(self._pending) >= CHUNK_IDS:
            self._pack_chunk()

    def _pack_chunk(self) -> None:
        words, blocks = encode(self._pending[:CHUNK_IDS])
        blocks["offset"] += self._file.size // WORD_DTYPE.itemsize
        self._blocks.append(blocks)
        self._file.write(words.tobytes())
        self._pending = self._pending[CHUNK_IDS:]

    def finish(self) -> dict[str, int]:
        """Flush buffered ids, write the indexes and trailer, and return the ``documents`` and ``tokens`` counts."""
        self._pack_chunk()
        blocks = np.concatenate(self._blocks)
        documents = np.concatenate(self._documents)
        trailer = np.array(
            (len(blocks), len(documents), self._pending.itemsize, MAGIC), TRAILER_DTYPE
        )
        self._file.write(blocks.tobytes() + documents.tobytes() + trailer.tobytes())
        return {"documents": len(documents), "tokens": int(documents["n_tokens"].sum())}


class TokenFileReader:
    """Random-access reader for an open token file. Document i spans positions ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        trailer_offset = stream.size() - TRAILER_DTYPE.itemsize
        trailer = stream.read_at(TRAILER_DTYPE.itemsize, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("Not a token file, or one that is cut off")
        num_blocks, num_documents, id_bytes, _ = np.frombuffer(
            trailer, TRAILER_DTYPE
        ).item()
        index_bytes = (
            num_blocks * BLOCK_DTYPE.itemsize + num_documents * DOCUMENT_DTYPE.itemsize
        )
        indexes = stream.read_at(index_bytes, trailer_offset - index_bytes)
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._blocks = np.frombuffer(indexes, BLOCK_DTYPE, num_blocks)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_DTYPE, num_documents, num_blocks * BLOCK_DTYPE.itemsize
        )
        self.bounds = np.concatenate([[0], np.cumsum(self.documents["n_tokens"])])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` as uint32, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(f"No ids from {start} to {stop}")
        blocks = self._blocks[start // BLOCK_IDS : (stop - 1) // BLOCK_IDS + 1].copy()
        base_offset = int(blocks["offset"][0])
        blocks["offset"] -= base_offset
        num_words = int(blocks["code_words"].sum() + blocks["escape_words"].sum())
        words = np.frombuffer(
            self._stream.read_at(
                num_words * WORD_DTYPE.itemsize, base_offset * WORD_DTYPE.itemsize
            ),
            WORD_DTYPE,
        )
        return decode(words, blocks, self._id_type)[start % BLOCK_IDS :][
            : stop - start
        ].astype("<u4")


def _write_shard(
    definition: Broadcast,
    end_id: int | None,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = TextEncoder(definition.value)
    with AtomicShardFile(
        folder, f"tokens-{first_batch['shard'][0].as_py():06}.s8b"
    ) as file:
        writer = TokenFileWriter(file, max(encoder.largest_id, end_id or 0))
        for batch in chain([first_batch], batches):
            for row_slice in bounded_slices(batch["text"], TEXT_SLICE_BYTES):
                token_ids, lengths = encoder.encode(batch["text"][row_slice])
                if end_id is not None:
                    token_ids, lengths = (
                        np.insert(token_ids, np.cumsum(lengths), end_id),
                        lengths + 1,
                    )
                writer.add(batch["doc_id"][row_slice], lengths, token_ids)
        counts = writer.finish()
    yield file.manifest_row(**counts)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each row's full text, append ``end_id`` unless it is None, write the files and return their manifest.

    ``tokenizer_file`` is read on the driver and broadcast. Null and empty texts produce only the end id. Rows with a
    null ``doc_id`` sort first, ties are ordered by text, and duplicate rows are kept. Empty input produces an empty
    manifest. Other columns are ignored. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    if end_id is not None and not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    spark = docs.sparkSession
    require_uncommitted(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    doc_id = col("doc_id").cast("long")
    sizes_df = materialize(
        docs.select(
            doc_id,
            (octet_length(text_or_empty()) + 10 * DOCUMENT_DTYPE.itemsize).alias(
                "bytes"
            ),
        )
    )
    sharded_df = compute_id_ranges(sizes_df, "doc_id", shards).deal(
        docs.select(doc_id, valid_text().alias("text")), "doc_id"
    )
    write_partition = partial(_write_shard, definition, end_id)
    return commit_files(
        sharded_df.sortWithinPartitions("doc_id", "text"),
        folder,
        write_partition,
        "documents bigint, tokens bigint",
    )


def _read_documents(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    reader = TokenFileReader(stream)
    chunk_boundaries = np.flatnonzero(np.diff(reader.bounds[:-1] // CHUNK_IDS)) + 1
    for low, high in pairwise([0, *chunk_boundaries, len(reader.documents)]):
        documents = reader.documents[low:high]
        bounds = reader.bounds[low : high + 1]
        token_ids = reader.ids(bounds[0], bounds[-1]) if bounds[-1] > bounds[0] else b""
        offsets = pa.py_buffer(4 * (bounds - bounds[0]))
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(documents), [None, offsets, pa.py_buffer(token_ids)]
        )
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": bounds[:-1] + entry["start"],
            "n_tokens": np.diff(bounds),
            "ids": packed.cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    start = expr("sum(tokens) OVER (ORDER BY file) - tokens")
    manifest = read_manifest(spark, folder).withColumn("start", start)
    return read_files(
        manifest,
        folder,
        _read_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
