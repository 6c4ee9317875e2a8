"""Path checks through Hadoop's FileSystem API, so they work on any file system Spark reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def source_file_name() -> Column:
    """The name of the file that a row was read from; Spark's metadata holds it as part of an address (``%20``)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a glob matches at least one path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?["):
        matches = fs.globStatus(hadoop_path)
        return matches is not None and len(matches) > 0
    return fs.exists(hadoop_path)


def move_to_archive(spark: SparkSession, folder: str, names: Iterable[str], archive_dir: str) -> int:
    """Move files of ``folder`` below ``archive_dir``, under their full former path; returns how many were moved.

    That is where Spark's own archiving of stream files puts them. Files that are no longer there are passed over.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source = path_of(folder)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = path_of(f"{archive_dir.rstrip('/')}{fs.makeQualified(source).toUri().getPath()}")
    fs.mkdirs(target)
    return sum(fs.rename(path_of(source, name), path_of(target, name)) for name in names if fs.exists(path_of(source, name)))
