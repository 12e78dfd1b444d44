"""`mapInArrow` functions for file operations that must run in Python.

Spark has no ZIP data source, and its `decode` fails the whole job on one invalid byte. These functions
only list, extract and decode files; all downstream processing uses Spark expressions.
"""

import io
import lzma
import os
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from plantlog.session import pickle_module_by_value

pickle_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
Opener = Callable[[], BinaryIO]

# `kind` is "file", "folder" or "link" (a symlink to a directory).
FILE_TREE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "kind": pa.string(), "modified_utc": pa.timestamp("us")}
)
MEMBERS_SCHEMA = pa.schema(
    {
        "source_zip": pa.string(),
        "internal_path": pa.string(),
        "member_bytes": pa.int64(),
        "reason": pa.string(),
    }
)
WRITE_RESULT_SCHEMA = pa.schema({"file_count": pa.int64()})

BATCH_ROWS = 10_000
# A text batch has several copies in memory: wide characters, UTF-8 and Arrow.
BATCH_BYTES = 1 << 20

# Exceptions that zipfile and its decompressors raise on corrupt, encrypted or missing input.
# File system failures are never raised as one of these; see `_StoredFile`.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file system failure, as opposed to a bad file. Fails the task so that Spark retries it."""


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except FileNotFoundError:
        raise
    except OSError as error:
        raise StorageError(_format_error(error)) from error


class _StoredFile(io.RawIOBase):
    """File wrapper that raises I/O errors as `StorageError`, so zipfile does not report them as corruption."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self._file, self._position = None, 0
        with _wrap_storage_errors():
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("an offset points before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        with _wrap_storage_errors():
            data = (
                self._file.read_at(
                    remaining if size < 0 else min(size, remaining), self._position
                )
                if remaining
                else b""
            )
        self._position += len(data)
        return data

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def contents_schema(encoding: str | None) -> pa.Schema:
    content_type = pa.string() if encoding else pa.binary()
    string = pa.string()
    return pa.schema(
        {
            "source_file": string,
            "source_zip": string,
            "content": content_type,
            "stage": string,
            "reason": string,
        }
    )


def expand_folders(batches: Batches, root: str, hand_over_at: float) -> Batches:
    """Replace each directory row with a recursive listing of its contents.

    Once `hand_over_at` subdirectories are queued, they are returned unlisted for redistribution across
    tasks. Traversal is deterministic, so a retried task returns the same subdirectories.
    """
    filesystem, base_path = _resolve_existing(root)

    def walk(directory: str) -> Iterator[tuple]:
        pending_dirs = deque([directory])
        while 0 < len(pending_dirs) < hand_over_at:
            selector = fs.FileSelector(
                f"{base_path}/{pending_dirs.popleft()}".rstrip("/"),
                allow_not_found=True,
            )
            for info in sorted(
                filesystem.get_file_info(selector), key=lambda info: info.path
            ):
                path = info.path[len(base_path) + 1 :]
                if info.type == fs.FileType.File:
                    yield path, "file", info.mtime_ns // 1000
                elif info.type == fs.FileType.Directory and os.path.islink(info.path):
                    yield path, "link", None
                elif info.type == fs.FileType.Directory:
                    pending_dirs.append(path)
        yield from ((path, "folder", None) for path in pending_dirs)

    for batch in batches:
        expanded = (
            walk(row[0]) if row[1] == "folder" else [row]
            for row in _iter_rows(batch, *FILE_TREE_SCHEMA.names)
        )
        yield from _to_record_batches(chain.from_iterable(expanded), FILE_TREE_SCHEMA)


def list_packed_archives(batches: Batches) -> Batches:
    for batch in batches:
        archives = (
            (path, partial(io.BytesIO, data))
            for path, data in _iter_rows(batch, "file_path", "file_bytes")
        )
        yield from _to_record_batches(_list_archives(archives), MEMBERS_SCHEMA)


def list_folder_archives(batches: Batches, root: str) -> Batches:
    filesystem, base_path = _resolve_existing(root)
    for batch in batches:
        paths = batch["file_path"].to_pylist()
        archives = (
            (path, partial(_StoredFile, filesystem, f"{base_path}/{path}"))
            for path in paths
        )
        yield from _to_record_batches(_list_archives(archives), MEMBERS_SCHEMA)


def read_packed_logs(batches: Batches, encoding: str | None) -> Batches:
    """Read packed logs. Each input row is a standalone log, or an archive with a list of members to extract."""

    def read_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for path, data, members in _iter_rows(
            batch, "file_path", "file_bytes", "members"
        ):
            opener = partial(io.BytesIO, data)
            yield from (
                _read_members(path, opener, members)
                if members
                else [_read_loose(path, opener)]
            )

    for batch in batches:
        yield from _decode_to_batches(read_batch(batch), encoding)


def read_packed_matches(
    batches: Batches, name_patterns: Sequence[str], encoding: str | None
) -> Batches:
    """Read each standalone log, and each archive member whose path contains one of `name_patterns`."""

    def read_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for path, data, is_archive in _iter_rows(
            batch, "file_path", "file_bytes", "is_archive"
        ):
            opener = partial(io.BytesIO, data)
            if is_archive:
                all_members = (
                    name
                    for _, name, _, reason in _list_archives([(path, opener)])
                    if not reason
                )
                members = [
                    name
                    for name in all_members
                    if any(pattern in name for pattern in name_patterns)
                ]
                yield from _read_members(path, opener, members)
            else:
                yield _read_loose(path, opener)

    for batch in batches:
        yield from _decode_to_batches(read_batch(batch), encoding)


def read_folder_logs(batches: Batches, root: str, encoding: str | None) -> Batches:
    """Read one log per input row. An archive is opened once for consecutive rows of its members."""
    filesystem, base_path = _resolve_existing(root)

    def make_opener(path: str) -> Opener:
        return partial(_StoredFile, filesystem, f"{base_path}/{path}")

    def read_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for archive_path, rows in groupby(
            _iter_rows(batch, "source_zip", "source_file"), key=lambda row: row[0]
        ):
            paths = [path for _, path in rows]
            if archive_path is None:
                yield from (_read_loose(path, make_opener(path)) for path in paths)
            else:
                yield from _read_members(archive_path, make_opener(archive_path), paths)

    for batch in batches:
        yield from _decode_to_batches(read_batch(batch), encoding)


def write_files(batches: Batches, root: str) -> Batches:
    """Write packed files under an existing mounted directory. Task retries are idempotent."""
    _, base_path = _resolve_existing(root)
    for batch in batches:
        mtimes_us = batch["modified_utc"].cast(pa.int64()).to_pylist()
        for (path, data), mtime_us in zip(
            _iter_rows(batch, "file_path", "file_bytes"), mtimes_us
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path")
            target_path = f"{base_path}/{path}"
            os.makedirs(os.path.dirname(target_path), exist_ok=True)
            with open(target_path, "wb") as file:
                file.write(data)
            os.utime(target_path, ns=(mtime_us * 1000, mtime_us * 1000))
        yield pa.record_batch([[batch.num_rows]], schema=WRITE_RESULT_SCHEMA)


def _list_archives(archives: Iterable[tuple[str, Opener]]) -> Iterator[tuple]:
    for path, opener in archives:
        try:
            with opener() as file, zipfile.ZipFile(file) as archive:
                member_sizes = {
                    entry.filename: entry.file_size for entry in archive.infolist()
                }
        except READ_ERRORS as error:
            yield path, None, None, _format_error(error)
        else:
            yield from (
                (path, name, size, None)
                for name, size in member_sizes.items()
                if not name.endswith("/")
            )


def _read_loose(path: str, opener: Opener) -> tuple:
    try:
        with opener() as file:
            return path, None, file.read(), None, None
    except FileNotFoundError as error:
        return path, None, None, "read", _format_error(error)


def _read_members(path: str, opener: Opener, members: list[str]) -> Iterator[tuple]:
    with ExitStack() as stack:
        try:
            archive = stack.enter_context(
                zipfile.ZipFile(stack.enter_context(opener()))
            )
        except READ_ERRORS as error:
            yield from (
                (member, path, None, "read", _format_error(error)) for member in members
            )
            return
        for member in members:
            try:
                yield member, path, archive.read(member), None, None
            except READ_ERRORS as error:
                yield member, path, None, "read", _format_error(error)


def _decode_to_batches(rows: Iterable[tuple], encoding: str | None) -> Batches:
    return _to_record_batches(
        (_decode_row(row, encoding) for row in rows), contents_schema(encoding)
    )


def _decode_row(row: tuple, encoding: str | None) -> tuple:
    source_file, source_zip, data, failed_stage, _ = row
    if failed_stage or not encoding:
        return row
    try:
        return (
            source_file,
            source_zip,
            data.decode(encoding).removeprefix("\ufeff"),
            None,
            None,
        )
    except UnicodeError as error:
        return source_file, source_zip, None, "decode", _format_error(error)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _resolve_existing(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory and check that it exists, so a missing mount is not mistaken for deleted files."""
    filesystem, base_path = resolve(root)
    if filesystem.get_file_info(base_path or "/").type != fs.FileType.Directory:
        raise StorageError(f"this executor cannot see the folder {root}")
    return filesystem, base_path


def resolve(root: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and base path for a qualified Hadoop path, which is not URL-encoded."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.strip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{bucket.rstrip('/')}/{path}".rstrip("/")


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Lazily convert rows to Python tuples to avoid a second in-memory copy of a batch of files."""
    return (
        tuple(value.as_py() for value in row)
        for row in zip(*(batch[column] for column in columns))
    )


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Yield batches limited by row count and size, so a large archive is never fully extracted in memory."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)
