"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Mapping
from itertools import product

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class OverlapError(ValueError):
    """Raised when an output path overlaps another location and could overwrite its data."""


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def is_within_folder(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether `location` equals `folder` or is nested under it."""
    location_uri, folder_uri = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (location, folder)
    )
    return location_uri.startswith(folder_uri)


def require_no_overlap(
    spark: SparkSession, outputs: Mapping[str, str], inputs: Mapping[str, str]
) -> None:
    """Raise `OverlapError` if an output path equals, contains or is nested under another input or output."""
    for (name, output), (other_name, other) in product(
        outputs.items(), {**inputs, **outputs}.items()
    ):
        if name != other_name and (
            is_within_folder(spark, other, output)
            or is_within_folder(spark, output, other)
        ):
            raise OverlapError(f"writing {name} would overwrite {other_name}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children, skipping `_` and `.` prefixes as Spark does. Intended for small folders."""
    file_system, path = resolve(spark, folder)
    names = (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_relative_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to `root`."""
    file_system, glob = resolve(
        spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", root) + f"/{pattern}"
    )
    depth = pattern.count("/") + 1
    return [
        "/".join(entry.getPath().toString().split("/")[-depth:])
        for entry in file_system.globStatus(glob) or []
    ]


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(rows._jdf.inputFiles())


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = resolve(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system. The target must not already exist."""
    file_system, path = resolve(spark, source)
    if not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
