"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    """Look up a Java class by its fully qualified name, avoiding one JVM round trip per package."""
    return getattr(spark._jvm, class_name)


def _open(spark: SparkSession, location: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `parent`."""
    filesystem, glob_path = _open(spark, f"{parent}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, using one listing fetched from the JVM as a single string."""
    filesystem, path = _open(spark, folder)
    if not filesystem.exists(path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    if not len(paths):
        return []
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        name[:-1] for name in listing.split(f"{paths[0].getParent().toString()}/")[1:]
    )


def make_file(spark: SparkSession, location: str) -> None:
    filesystem, path = _open(spark, location)
    filesystem.create(path, False).close()


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _open(spark, location)
    filesystem.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _open(spark, location)
    return filesystem.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = _open(spark, source)
    if not filesystem.rename(path, _open(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


class ManagedFolder:
    """A folder created and owned by the current run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self.location = f"{parent}/{self.name}"
        self._filesystem, self._path = _open(spark, self.location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(self.location)
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
