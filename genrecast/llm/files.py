"""Files that tasks write and read in a folder all machines share.

Any store that Arrow knows will do (file, hdfs, s3, gs). A task writes each
file under a name of its own and reports it in its result. The reported names
are the ones that count, so what a lost or repeated task left behind is never
read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_new(folder: str, suffix: str, content: bytes) -> str:
    """Write a new file and return its name."""
    name = f"{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(content)
    return name


def read_part(folder: str, name: str, offset: int = 0, length: int | None = None) -> bytes:
    """The bytes of a file, or part of them; a negative offset counts from the end."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        start = offset if offset >= 0 else file.size() + offset
        return file.read_at(file.size() - start if length is None else length, start)
