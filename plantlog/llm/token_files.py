"""Read and write a corpus as Simple-8b token files.

A token folder contains `part-*.s8b` files whose names sort in doc_id order. Each file is a sequence of frames
of about a megabyte, each holding whole documents. The `manifest` Parquet table lists the frames as (file, offset,
n_bytes, start, n_documents, n_tokens). It is written last, so its presence marks the folder as complete. Frames
are little-endian and self-contained, and can be memory-mapped:

    header      magic, then escape width and the counts of documents, blocks + 1, words and escapes (u64 each)
    documents   doc ids (i64), then the cumulative token count at the end of each document (i64)
    blocks      word offsets (i64), then escape offsets (i64)
    ids         Simple-8b words (u64), then escaped ids (u32)
    padding     zeros, so that the frame ends on a 64-bit boundary
    trailer     CRC-32 of all of the above (u32)
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlog.llm.batches import map_batches
from plantlog.llm.corpus import document_texts, materialize_table
from plantlog.llm.ordering import exclusive_running_sum
from plantlog.llm.simple8b import BLOCK_IDS, EncodedIds, decode, encode
from plantlog.llm.tokenizing import DocumentEncoder
from plantlog.sources.file_tasks import resolve
from plantlog.sources.filesystem import SharedPath

MAGIC = b"S8BTOK01"
_HEADER = "<8s5Q"
_TRAILER_BYTES = 4
_SECTION_TYPES = ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4")


class Frame(NamedTuple):
    """A batch of consecutive documents and their encoded token ids."""

    doc_ids: np.ndarray
    ends: np.ndarray
    coded: EncodedIds

    def to_bytes(self) -> bytes:
        escape_width, word_offsets, _, words, escapes = self.coded
        header = struct.pack(
            _HEADER,
            MAGIC,
            escape_width,
            len(self.doc_ids),
            len(word_offsets),
            len(words),
            len(escapes),
        )
        sections = zip((self.doc_ids, self.ends, *self.coded[1:]), _SECTION_TYPES)
        body = header + b"".join(
            section.astype(dtype).tobytes() for section, dtype in sections
        )
        body += bytes(-(len(body) + _TRAILER_BYTES) % 8)
        return body + _checksum_trailer(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Frame":
        """Deserialize a frame. Raises ValueError if it is corrupt, truncated or in another format."""
        body = memoryview(data)[:-_TRAILER_BYTES]
        trailer = data[-_TRAILER_BYTES:]
        if body[: len(MAGIC)] != MAGIC or trailer != _checksum_trailer(body):
            raise ValueError("Not an intact frame of a token file.")
        _, escape_width, n_documents, n_offsets, n_words, n_escapes = (
            struct.unpack_from(_HEADER, body)
        )
        sections, offset = [], struct.calcsize(_HEADER)
        for count, dtype in zip(
            (n_documents, n_documents, n_offsets, n_offsets, n_words, n_escapes),
            _SECTION_TYPES,
        ):
            sections.append(np.frombuffer(body, dtype, count, offset))
            offset += sections[-1].nbytes
        return cls(*sections[:2], EncodedIds(escape_width, *sections[2:]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [start, end), decoding only the blocks that contain them."""
        first_block, offset = divmod(start, BLOCK_IDS)
        return decode(self.coded, first_block, -(-end // BLOCK_IDS))[
            offset : offset + end - start
        ]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows, write them to a new `folder` in ascending doc_id order and return the manifest.

    Each text is encoded in full and followed by `end_id`; a null or empty text produces only `end_id`. Rows
    are deduplicated by id, null ids are dropped, and other columns are ignored. Empty input yields an
    empty manifest. A retried task atomically rewrites the same file.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    folder = target.qualified()
    encoder = DocumentEncoder(spark, tokenizer_file, end_id)

    def write_partition(batches):
        partition_id = TaskContext.get().partitionId()
        slices = encoder.encode(batches)
        if (first_slice := next(slices, None)) is None:
            return
        with _open_atomic(folder, filename := f"part-{partition_id:07d}.s8b") as stream:
            for doc_ids, lengths, ids in chain([first_slice], slices):
                data = Frame(doc_ids, np.cumsum(lengths), encode(ids)).to_bytes()
                yield [partition_id], [filename], [stream.tell()], [len(data)], [
                    len(doc_ids)
                ], [len(ids)]
                stream.write(data)

    sorted_texts = (
        document_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    schema = "part int, file string, offset long, n_bytes long, n_documents long, n_tokens long"
    frames = materialize_table(
        map_batches(sorted_texts, write_partition, schema), "token-frames"
    )
    _with_start_offsets(frames).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian u32 bytes)."""
    folder = SharedPath(spark, folder).qualified()

    def read_frames(batches):
        filesystem, path = resolve(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                frame = Frame.from_bytes(
                    file.read_at(entry["n_bytes"], entry["offset"])
                )
            lengths = np.diff(frame.ends, prepend=0)
            documents = [
                ids.tobytes() for ids in np.split(decode(frame.coded), frame.ends[:-1])
            ]
            yield frame.doc_ids, entry[
                "start"
            ] + frame.ends - lengths, lengths, documents

    # Manifest rows are small but each represents megabytes of work, so their partitions must not be coalesced.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        n_partitions, "start"
    )
    return map_batches(
        manifest, read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_start_offsets(frames: DataFrame) -> DataFrame:
    """Add each frame's global token offset: its offset within its file plus the token totals of all earlier files."""
    totals = frames.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partition_offsets = totals.select(
        "part",
        exclusive_running_sum("n_tokens", Window.orderBy("part")).alias("earlier"),
    )
    start = (
        F.col("earlier")
        + exclusive_running_sum(
            "n_tokens", Window.partitionBy("part").orderBy("offset")
        )
    ).alias("start")
    return frames.join(partition_offsets, "part").select(
        "file", "offset", "n_bytes", start, "n_documents", "n_tokens"
    )


def _checksum_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


@contextmanager
def _open_atomic(folder: str, name: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to `name` once the write succeeds."""
    filesystem, path = resolve(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
