"""Read and write token ids as Huffman-encoded binary files, sorted by document id.

A folder contains the token files and ``manifest``, a Parquet table that records their order. Each
file is self-contained, with the following little-endian layout:

    header       ``MAGIC`` (8 bytes), then the ids per block and the lengths of the next five sections as uint64
    lengths      uint8 per id: codeword length in the canonical Huffman code shared by all files
    doc_ids      int64 per document, ascending
    n_tokens     uint32 per document
    checkpoints  uint64 per block: bit offset into the payload
    payload      codewords, most significant bit first

Each document starts a new, byte-aligned block, and every block can be decoded independently.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landsieve.files import HadoopPath, TaskFolder
from landsieve.kernels.edges import expand_counts, slice_by_load
from landsieve.llm.huffman import HuffmanCode, compute_code_lengths
from landsieve.llm.tasks import sizes_to_offsets, pack, slice_by_size, unpack
from landsieve.runtime import repartition_without_coalescing, materialize

MAGIC = b"HUFFIDS1"
HEADER_FORMAT = "<8s6Q"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
PART_TYPES = ("u1", "<i8", "<u4", "<u8", "u1")

# Exclusive upper bound on token ids. Caps the size of the frequency and code tables.
ID_LIMIT = 2**20
IDS_PER_STEP = 2**21

ENCODED_SCHEMA = (
    "range_no int, doc_id bigint, n_tokens bigint, checkpoints binary, payload binary"
)
WRITTEN_FILES_SCHEMA = "range_no int, name string, first_doc_id bigint, n_docs bigint, n_tokens bigint, start_in_range bigint"


def write_token_files(
    tokens: DataFrame,
    folder: str,
    max_bits: int = 20,
    block_ids: int = 512,
    file_ids: int = 2**23,
) -> DataFrame:
    """Write ``doc_id`` and ``ids`` (packed little-endian uint32) to a new folder and return the manifest.

    The Huffman code is built from global token frequencies. Documents are encoded before sorting, so
    only compressed bytes are shuffled. Files hold up to roughly ``file_ids`` ids, or one longer document.
    The manifest is written last, so a folder without one is an incomplete write.

    Null ``ids`` are treated as an empty document. Rows with the same ``doc_id`` are all written, ordered
    by their encoded bytes. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    """
    root = HadoopPath(tokens.sparkSession, folder)
    if root.names():
        raise FileExistsError(folder)
    documents = tokens.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    documents = materialize(documents, compression="zstd")
    counts = _global_counts(documents)
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    range_boundaries = _compute_range_boundaries(
        documents, math.ceil(counts.sum() / file_ids)
    )

    output_folder = TaskFolder(root.make_folder().qualified())
    written_files = materialize(
        documents.mapInArrow(
            partial(_encode, code, block_ids, range_boundaries), ENCODED_SCHEMA
        )
        .repartitionById(len(range_boundaries) + 1, "range_no")
        .sortWithinPartitions("doc_id", "payload", "n_tokens")
        .mapInArrow(
            partial(_write_range, output_folder, code.lengths, block_ids, file_ids),
            WRITTEN_FILES_SCHEMA,
        )
    )
    range_offsets = (
        written_files.groupBy("range_no")
        .agg(expr("sum(n_tokens) AS n"))
        .selectExpr("range_no", "sum(n) OVER (ORDER BY range_no) - n AS range_start")
    )
    written_files.join(range_offsets, "range_no").selectExpr(
        "name",
        "first_doc_id",
        "n_docs",
        "n_tokens",
        "range_start + start_in_range AS start",
    ).write.parquet((root / "manifest").path)
    return read_manifest(tokens.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's ``name``, ``first_doc_id``, ``n_docs``, ``n_tokens`` and ``start`` (global token offset)."""
    return spark.read.parquet((HadoopPath(spark, folder) / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    files = repartition_without_coalescing(
        read_manifest(spark, folder).select("name", "start")
    )
    decode = partial(_read_files, TaskFolder(HadoopPath(spark, folder).qualified()))
    return files.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Reader for a single token file. Can be used in a training loop without a Spark session."""

    def __init__(self, content: bytes) -> None:
        magic, self.block_ids, *counts = struct.unpack_from(
            HEADER_FORMAT, content.ljust(HEADER_BYTES)
        )
        section_offsets = HEADER_BYTES + sizes_to_offsets(
            [
                count * np.dtype(dtype).itemsize
                for dtype, count in zip(PART_TYPES, counts)
            ]
        )
        if magic != MAGIC or section_offsets[-1] != len(content):
            raise ValueError("this is not a whole token file")
        lengths, self.doc_ids, n_tokens, checkpoints, self._payload = (
            np.frombuffer(content, *section)
            for section in zip(PART_TYPES, counts, section_offsets)
        )
        self.code = HuffmanCode(lengths)
        self.n_tokens = n_tokens.astype(np.int64)
        self._checkpoints = np.append(
            checkpoints.astype(np.int64), 8 * len(self._payload)
        )
        self._first_block = sizes_to_offsets(-(-self.n_tokens // self.block_ids))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``[start, stop)``, decoding only their blocks."""
        _, _, block_sizes = _split_into_blocks(
            self.n_tokens[start:stop], self.block_ids
        )
        bit_offsets = self._checkpoints[
            self._first_block[start] : self._first_block[stop] + 1
        ]
        return self.code.decode(
            self._payload[bit_offsets[0] // 8 : bit_offsets[-1] // 8],
            bit_offsets[:-1] - bit_offsets[0],
            block_sizes,
        )


def _global_counts(documents: DataFrame) -> np.ndarray:
    totals = (
        documents.select("ids")
        .mapInArrow(_count_ids, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    ids, frequencies = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = frequencies
    return counts


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ID_LIMIT, np.int64)
    for batch in batches:
        for chunk in slice_by_size(batch["ids"]):
            ids, _ = unpack(batch["ids"][chunk], np.uint32)
            if ids.max(initial=0) >= ID_LIMIT:
                raise ValueError(f"token ids must be below {ID_LIMIT}")
            chunk_counts = np.bincount(ids)
            counts[: len(chunk_counts)] += chunk_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_range_boundaries(documents: DataFrame, n_files: int) -> np.ndarray:
    """Estimate ``doc_id`` boundaries for balanced range partitions. Exact values only affect file assignment."""
    spark = documents.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_ranges = max(
        parallelism,
        min(2 * n_files, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    return np.unique(
        documents.approxQuantile(
            "doc_id", [k / n_ranges for k in range(1, n_ranges)], 0.1 / n_ranges
        )
    )


def _split_into_blocks(
    n_tokens: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's document index, token offset within that document, and token count."""
    doc_idx, block_idx = expand_counts(-(-n_tokens // block_ids))
    block_starts = block_idx * block_ids
    return (
        doc_idx,
        block_starts,
        np.minimum(n_tokens[doc_idx] - block_starts, block_ids),
    )


def _encode(
    code: HuffmanCode,
    block_ids: int,
    borders: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each document independently, with checkpoints as bit offsets from the start of the document."""
    for batch in batches:
        for chunk in slice_by_size(batch["ids"], IDS_PER_STEP):
            doc_ids, (ids, doc_offsets) = batch["doc_id"][chunk], unpack(
                batch["ids"][chunk], np.uint32
            )
            payload, byte_offsets, bit_offsets = code.encode(ids, doc_offsets)
            doc_idx, block_starts, _ = _split_into_blocks(
                np.diff(doc_offsets), block_ids
            )
            checkpoints = (
                bit_offsets[doc_offsets[doc_idx] + block_starts]
                - 8 * byte_offsets[doc_idx]
            )
            yield pa.record_batch(
                {
                    "range_no": borders.searchsorted(doc_ids.to_numpy()).astype(
                        np.int32
                    ),
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(doc_offsets),
                    "checkpoints": pack(
                        checkpoints, doc_idx.searchsorted(np.arange(len(doc_offsets)))
                    ),
                    "payload": pack(payload, byte_offsets),
                }
            )


def _write_range(
    folder: TaskFolder,
    lengths: np.ndarray,
    block_ids: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one sorted range partition. Idempotent: a retried task produces the same file names and contents."""
    token_offset = 0
    for file_idx, chunks in groupby(_split_by_file(batches, file_ids), itemgetter(0)):
        batch = pa.concat_batches([chunk for _, chunk in chunks])
        range_no = batch["range_no"][0].as_py()
        n_tokens = int(batch["n_tokens"].to_numpy().sum())
        name = f"tokens-{range_no:06d}-{file_idx:06d}.huff"
        with folder.create(name) as output:
            output.writelines(_serialize_file_parts(batch, lengths, block_ids))
        yield pa.record_batch(
            {
                "range_no": batch["range_no"][:1],
                "name": [name],
                "first_doc_id": batch["doc_id"][:1],
                "n_docs": [len(batch)],
                "n_tokens": [n_tokens],
                "start_in_range": [token_offset],
            }
        )
        token_offset += n_tokens


def _split_by_file(
    batches: Iterator[pa.RecordBatch], file_ids: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at file boundaries. Empty documents count as one token, which limits the rows per file."""
    running_total = 0
    for batch in filter(len, batches):
        offsets = running_total + sizes_to_offsets(batch["n_tokens"].to_numpy().clip(1))
        file_idx = offsets[:-1] // file_ids
        running_total = offsets[-1]
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(file_idx)) + 1, len(batch)]
        ):
            yield int(file_idx[start]), batch[start:stop]


def _serialize_file_parts(
    batch: pa.RecordBatch, lengths: np.ndarray, block_ids: int
) -> list[bytes]:
    payload, byte_offsets = unpack(batch["payload"])
    checkpoints, block_offsets = unpack(batch["checkpoints"], np.int64)
    checkpoints = checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))
    sections = (
        lengths,
        batch["doc_id"].to_numpy(),
        batch["n_tokens"].to_numpy(),
        checkpoints,
        payload,
    )
    header = struct.pack(HEADER_FORMAT, MAGIC, block_ids, *map(len, sections))
    return [
        header,
        *(
            section.astype(dtype, copy=False).tobytes()
            for section, dtype in zip(sections, PART_TYPES)
        ),
    ]


def _read_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file = TokenFile(folder.read(entry["name"]))
        doc_offsets = entry["start"] + sizes_to_offsets(file.n_tokens)
        for chunk in slice_by_load(file.n_tokens, IDS_PER_STEP):
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids[chunk].copy(),
                    "start": doc_offsets[chunk],
                    "n_tokens": file.n_tokens[chunk],
                    "ids": pack(
                        file.ids(chunk.start, chunk.stop),
                        sizes_to_offsets(file.n_tokens[chunk]),
                    ),
                }
            )
