"""Direct filesystem access for operations that Spark's writers don't support."""

import re

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession


def absolute(location: str) -> str:
    """Return a fully qualified URI that resolves identically in every process.

    Paths without a scheme resolve against the cluster's default filesystem, as in Spark's readers.
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", location):
        return location.rstrip("/")
    sc = SparkSession.active().sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    )


def literal(location: str) -> str:
    """Qualify a location and escape its glob characters so Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", absolute(location))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem for a location and the path within it."""
    scheme, _, rest = absolute(location).partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = resolve_filesystem(location)
    return fs.get_file_info(path).type != FileType.NotFound


def is_file(location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    fs, path = resolve_filesystem(location)
    return fs.get_file_info(path).is_file


def is_committed(location: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(f"{location}/_SUCCESS")


def touch(location: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve_filesystem(location)
    fs.create_dir(path.rpartition("/")[0])
    fs.open_output_stream(path).close()


def list_numbered_folders(location: str) -> list[int]:
    """List numeric subfolder names as integers, in descending order."""
    return sorted(
        (int(name) for name in list_names(location) if name.isdigit()), reverse=True
    )


def list_committed_folders(location: str) -> list[str]:
    """List the names of subfolders that contain a committed Spark write."""
    return [name for name in list_names(location) if is_committed(f"{location}/{name}")]


def list_names(location: str) -> list[str]:
    """List a folder's entry names non-recursively. Intended for small folders only."""
    fs, path = resolve_filesystem(location)
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries]
