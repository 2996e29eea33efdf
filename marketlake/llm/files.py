"""Files that tasks write and read themselves, on any storage that an URI names.

Tasks may run twice (retries, speculation), so every attempt writes files with
names of its own; which of them count is told by the rows the task returns,
and Spark keeps the rows of one attempt only.
"""

from __future__ import annotations

from pyarrow import fs


def open_for_writing(uri: str):
    """An output stream for a new file below an existing or new folder."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_for_reading(uri: str):
    """A seekable file."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
