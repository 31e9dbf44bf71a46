"""Read and write binary files directly from Spark tasks, on any file system that PyArrow supports.

Each task attempt writes to a unique file name and records it in a manifest table that Spark commits. Readers use only
the manifest, so orphaned files from failed or duplicate attempts are ignored, and no shared file is renamed or deleted.
"""

import os
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles, TaskContext

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def new_file_name(extension: str) -> str:
    """Return a unique file name that sorts by partition id."""
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.{extension}"


def create(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{name}", compression=None)


def open_seekable(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def memory_map_file(folder: str, name: str) -> pa.Buffer:
    """Memory-map a file. A remote file is first cached on the executor's local disk, where its tasks share it."""
    file_system, path = _resolve_filesystem(folder)
    is_local = isinstance(file_system, LocalFileSystem)
    local_path = os.path.join(path if is_local else SparkFiles.getRootDirectory(), name)
    if not is_local and not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        with open_seekable(folder, name) as remote_file, open(
            temp_path, "wb"
        ) as temp_file:
            temp_file.write(remote_file.read_buffer())
        os.replace(temp_path, local_path)
    with pa.memory_map(local_path) as file:
        return file.read_buffer()


def _resolve_filesystem(qualified_folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = qualified_folder.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
