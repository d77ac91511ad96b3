"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import SplitResult

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)
        if self._fs.getUri().getScheme() == "file":
            # Skip checksum files, which would make an export unreadable after a manual edit.
            self._fs = self._fs.getRawFileSystem()

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def uri(self, path: str) -> SplitResult:
        """Return the fully qualified URI of ``path``, including scheme and authority."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return SplitResult(
            uri.getScheme(), uri.getAuthority() or "", uri.getPath(), "", ""
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically."""
        temp_path = _make_hidden_temp_path(path)
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self._move(temp_path, path)

    def write_lines(self, path: str, lines_df: DataFrame) -> None:
        """Write a DataFrame of strings to a single file atomically.

        Partitions are written in parallel, then concatenated in order.
        """
        if self._fs.isDirectory(self._path(path)):
            raise IsADirectoryError(f"{path} is a folder")
        temp_dir = _make_hidden_temp_path(path)
        try:
            lines_df.write.option("maxRecordsPerFile", 0).text(
                temp_dir, compression="none"
            )
            part_names = (
                name for name in self.names(temp_dir) if name.startswith("part-")
            )
            parts = [
                f"{temp_dir}/{name}"
                for name in sorted(part_names, key=_parse_part_number)
            ]
            merged_path = (
                parts[0]
                if len(parts) == 1
                else self._concatenate(parts, f"{temp_dir}/whole")
            )
            self._move(merged_path, path)
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def _concatenate(self, parts: list[str], path: str) -> str:
        with closing(self._fs.create(self._path(path))) as target:
            for part in parts:
                with closing(self._fs.open(self._path(part))) as source:
                    self._hadoop("io.IOUtils").copyBytes(
                        source, target, self._conf, False
                    )
        return path

    def remove_scratch(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._fs.delete(self._path(directory), True)

    def move_into(self, path: str, target_dir: str) -> None:
        """Move a file or directory into ``target_dir`` (created if missing), keeping its name."""
        self._fs.mkdirs(self._path(target_dir))
        self._move(path, f"{target_dir}/{path.rpartition('/')[2]}")

    def _move(self, source_path: str, target_path: str) -> None:
        source = self._path(source_path)
        target = self._path(target_path)
        if not self._fs.rename(source, target):
            # HDFS and object stores need an explicit OVERWRITE to rename over an existing file.
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("fs.FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source, target, options)


def _parse_part_number(name: str) -> int:
    return int(name.split("-")[1])


def _make_hidden_temp_path(path: str) -> str:
    """Return a unique sibling of ``path`` that Spark's readers ignore as hidden."""
    parent_dir, separator, _ = path.rpartition("/")
    return f"{parent_dir}{separator}_draft-{uuid.uuid4().hex}"
