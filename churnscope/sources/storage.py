"""Small file-system helpers over Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps every path scheme Spark can read
(local, HDFS, object stores) working the same way.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: a lost executor then costs a re-read, not a recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_folder(spark: SparkSession, new: str, place: str, old: str) -> None:
    """Move a finished folder into place; a folder already there is moved to ``old``, not deleted."""
    fs, source = _fs_and_path(spark, new)
    target, kept = _fs_and_path(spark, place)[1], _fs_and_path(spark, old)[1]
    if fs.exists(target):
        fs.mkdirs(kept.getParent())
        if not fs.rename(target, kept):
            raise OSError(f"could not move {place} aside")
    if not fs.rename(source, target):
        raise OSError(f"could not move {new} to {place}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created (recursively); a missing path is not an error."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished steps.

    It does so once the driver has collected the tables behind them, which may
    otherwise come long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see either nothing or the whole file.

    The text goes to a hidden sibling first and is then renamed into place. An
    existing file stays as it is and raises ``FileExistsError``.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        raise FileExistsError(path)
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
