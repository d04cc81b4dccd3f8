"""Replaces folders in one step, so that readers never find half of a new version or lose the old one.

What a new version replaces is kept in a folder ``_replaced`` beside it, which
Spark's readers skip. How long to keep it is up to the storage's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class _Folder:
    """A folder in any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.to_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self.to_path(path.rstrip("/"))
        self.files = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.partition_name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        self.run = uuid.uuid4().hex[:12]

    def fill(self, new, write: Callable[[str], None]) -> None:
        """Let ``write`` make a new folder; nothing stays of it if that fails."""
        try:
            write(new.toString())
        except BaseException:
            self.files.delete(new, True)
            raise

    def move(self, source, target) -> None:
        self.files.mkdirs(target.getParent())
        if not self.files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")

    def switch(self, new, target, replaced) -> None:
        """Put ``new``, if it exists, in the place of ``target``, which moves to ``replaced``."""
        had = self.files.exists(target)
        if had:
            self.move(target, replaced)
        try:
            if self.files.exists(new):
                self.move(new, target)
        except BaseException:
            if had:
                self.move(replaced, target)
            raise


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then give it that name; ``path`` stays as it was if writing fails."""
    folder = _Folder(spark, path)
    name, parent = folder.path.getName(), folder.path.getParent()
    new = folder.to_path(parent, f"_new-{name}-{folder.run}")
    folder.fill(new, write)
    folder.switch(new, folder.path, folder.to_path(parent, f"_replaced/{name}-{folder.run}"))


class StagedFolders:
    """Folders that are written together beside ``path`` and take its place one after the other.

    What is left of them goes when the context ends.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folder = spark, _Folder(spark, path)
        self.parent, self.name = self.folder.path.getParent(), self.folder.path.getName()
        self.root = self.folder.to_path(self.parent, f"_new-{self.name}-{self.folder.run}")
        self.number = 0

    def __enter__(self) -> StagedFolders:
        return self

    def __exit__(self, *_) -> None:
        self.folder.files.delete(self.root, True)

    def path(self, name: str) -> str:
        return f"{self.root.toString()}/{name}"

    def partition(self, name: str, column: str, value: str) -> str:
        return f"{name}/{self.folder.partition_name(column, value)}"

    def switch(self, name: str, copy: bool = False) -> None:
        """Put the staged folder, or a copy of it, in the place of ``path``."""
        self.number += 1
        new, files = self.folder.to_path(self.root, name), self.folder.files
        if copy:
            twin = self.folder.to_path(self.root, f"copy-{self.number}")
            self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(files, new, files, twin, False, self.spark._jsc.hadoopConfiguration())
            new = twin
        self.folder.switch(new, self.folder.path, self.folder.to_path(self.parent, f"_replaced/{self.name}-{self.folder.run}-{self.number}"))


def replace_partitions(
    spark: SparkSession, path: str, column: str, values: list[str], write: Callable[[str], None] | None
) -> None:
    """Replace the partitions of these values by what ``write`` puts in a new folder, partitioned by ``column``.

    A value without rows there, or any value if ``write`` is None, has no
    partition afterwards. Other partitions stay.
    """
    folder = _Folder(spark, path)
    folder.files.mkdirs(folder.path)
    new = folder.to_path(folder.path, f"_new-{folder.run}")
    if write:
        folder.fill(new, write)
    for value in values:
        name = folder.partition_name(column, value)
        kept = folder.to_path(folder.path, f"_replaced/{folder.run}")
        folder.switch(folder.to_path(new, name), folder.to_path(folder.path, name), folder.to_path(kept, name))
    folder.files.delete(new, True)
