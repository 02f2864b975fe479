"""Listing and reading raw files inside tasks, on any file system that PyArrow can reach."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

FILE_ENTRY_SCHEMA = (
    "path string, is_folder boolean, modified_at timestamp, size_bytes bigint"
)

_ENTRIES_PER_BATCH = 10_000
_CHARS_PER_BATCH = 16 << 20


def open_filesystem(folder: str) -> fs.FileSystem:
    """The files below a URI, by their relative paths."""
    file_system, base = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base, file_system)


def expand_folders(
    entries: Iterator[pa.RecordBatch], folder: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace every entry that is a folder by the entries in it."""
    files = open_filesystem(folder)
    for batch in entries:
        yield batch.filter(~batch["is_folder"].to_numpy(False))
        for path in batch["path"].filter(batch["is_folder"]).to_pylist():
            found = files.get_file_info(fs.FileSelector(path, recursive=recursive))
            columns = [
                [entry.path for entry in found],
                [entry.type == fs.FileType.Directory for entry in found],
                [entry.mtime for entry in found],
                [entry.size for entry in found],
            ]
            yield from pa.table(columns, schema=batch.schema).to_batches(
                _ENTRIES_PER_BATCH
            )


def read_file_contents(
    listed: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Add the whole text of each row's ``path``, handing rows on before they fill the memory.

    Bytes that are not UTF-8 become the replacement character.
    """
    files = open_filesystem(folder)
    for batch in listed:
        bodies, n_chars = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with files.open_input_stream(path, compression=None) as file:
                bodies.append(file.read().decode(errors="replace"))
            n_chars += len(bodies[-1])
            if n_chars >= _CHARS_PER_BATCH or end == len(batch):
                yield batch[end - len(bodies) : end].append_column(
                    "body", pa.array(bodies)
                )
                bodies, n_chars = [], 0
