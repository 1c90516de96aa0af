"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

GLOB_CHARACTER = r"[\\*?\[\]{}]"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a pattern."""
    return re.sub(GLOB_CHARACTER, r"\\\g<0>", path)


def scanned_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports URL-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def files_digest(spark: SparkSession, uris: Sequence[str]) -> int:
    """Hash the paths, sizes and modification times of a DataFrame's `inputFiles`."""
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(unquote(uri)) for uri in {*uris}]
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class FileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at a literal path."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the existing paths that match a glob pattern, sorted by name."""
        fs, path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )

    def qualified(self, location: str) -> str:
        """Return a path as a fully qualified URI, the format Spark uses for input files."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toUri().toString()

    def read_text(self, file: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        fs, path = self._resolve(file)
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, file: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        fs, path = self._resolve(file)
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def publish_text(self, file: str, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        temp_file = f"{file}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_file, text)
        fs, path = self._resolve(file)
        if fs.exists(path) or not fs.rename(self._path(temp_file), path):
            raise FileExistsError(file)

    def copy(self, source: str, target: str) -> None:
        """Copy a file from `source` to `target`."""
        source_fs, source_path = self._resolve(source)
        target_fs, target_path = self._resolve(target)
        self._hadoop.FileUtil.copy(
            source_fs, source_path, target_fs, target_path, False, self._configuration
        )

    def make_session_folder(self, folder: str) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        fs, path = self._resolve(folder)
        if fs.exists(path):
            raise FileExistsError(folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def release_session_folder(self, folder: str) -> None:
        """Delete a directory immediately, but only if `make_session_folder` created it."""
        fs, path = self._resolve(folder)
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def _resolve(self, location: str):
        path = self._path(str(location))
        return path.getFileSystem(self._configuration), path
