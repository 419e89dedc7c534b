"""List and read files using Arrow filesystems, which, unlike Spark's readers, do not skip hidden files."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType


def list_folders(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """List each folder non-recursively. Every ``path`` is relative to the root and is empty or starts with a slash."""
    file_system, root = _resolve_filesystem(root_uri)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            if entries := file_system.get_file_info(FileSelector(root + folder)):
                yield pa.record_batch(
                    {
                        "path": [f"{folder}/{entry.base_name}" for entry in entries],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                        "size": pa.array([entry.size for entry in entries], pa.int64()),
                        "landed_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                    }
                )


def read_texts(paths: pa.Array, root_uri: str) -> pa.Array:
    """Read each file in full as UTF-8, decoding invalid bytes as replacement characters.

    A file deleted after listing is read as an empty string, so it is quarantined instead of failing the batch.
    """
    file_system, root = _resolve_filesystem(root_uri)

    def read_file(path: str) -> str:
        try:
            with file_system.open_input_file(root + path) as file:
                return file.read().decode(errors="replace")
        except FileNotFoundError:
            return ""

    return pa.array(map(read_file, paths.to_pylist()), pa.string())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(uri)
    return file_system, path.rstrip("/")
