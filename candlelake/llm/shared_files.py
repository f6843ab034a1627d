"""Files in shared storage, as tasks open them by themselves."""

from __future__ import annotations

from pyarrow.fs import FileSystem


def open_folder(location: str) -> tuple[FileSystem, str]:
    """The file system of an absolute path or URI, and the path on it."""
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
