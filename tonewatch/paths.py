"""Path utilities for any file system accessible to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A ``pathlib``-style wrapper around a Hadoop path for listing, renaming and small-file I/O."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = self._java_class("Path")(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Return [] if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> SharedPath:
        """Return a unique hidden staging path in this directory, to be renamed once the write completes."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def working_folder(self) -> Iterator[SharedPath]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self / f"work-{uuid.uuid4().hex}"
        temp_dir.make_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def rename(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or overwrite this file, so that readers never see a partial write."""
        staging_path = SharedPath(
            self._spark, self._path.getParent().toString()
        ).draft()
        stream = self._fs.create(staging_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_option = self._java_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._java_class("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(staging_path._path, self._path, options)

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
