"""Small files and folders on whatever file system Spark uses."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def names(spark: SparkSession, folder: str) -> list[str]:
    """What a folder holds; nothing if it does not exist."""
    fs, hpath, _ = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def average_size(spark: SparkSession, folder: str) -> float:
    """Bytes per file below a folder."""
    fs, hpath, _ = _fs(spark, folder)
    summary = fs.getContentSummary(hpath)
    return summary.getLength() / max(summary.getFileCount(), 1)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that appears with its whole content at once; False if it exists already."""
    fs, hpath, jvm = _fs(spark, path)
    draft = hpath.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, hpath, options)
        return True
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)
