"""Files by path or URI, on the driver and on executors."""

from __future__ import annotations

import os
import uuid


def filesystem(uri: str):
    """A pyarrow filesystem and the path inside it for a local path or URI."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def opens(uri: str) -> bool:
    """Whether Python code can open files there; Spark itself may know more kinds of storage."""
    try:
        return filesystem(uri) is not None
    except (ValueError, OSError):
        return False


def create_once(path: str, content: str) -> bool:
    """Create a small file whole unless it exists; of several callers at once, one gets True.

    Relies on renames that don't replace files, as on local disks and HDFS.
    """
    from pyarrow import fs as pafs

    fs, target = filesystem(path)
    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
    hidden = f"{target.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(hidden) as out:
        out.write(content.encode())
    try:
        if isinstance(fs, pafs.LocalFileSystem):
            os.link(hidden, target)
            fs.delete_file(hidden)
        else:
            fs.move(hidden, target)
        return True
    except OSError:
        fs.delete_file(hidden)
        if fs.get_file_info(target).type == pafs.FileType.NotFound:
            raise
        return False
