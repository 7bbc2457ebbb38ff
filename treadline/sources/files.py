"""File utilities for any file system that Spark supports (local, HDFS or an object store)."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as catalogs require."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, pattern: str) -> str | None:
    """Fingerprint the data files under a path or glob by path, size and mtime. Return None if there are none."""
    fs, hadoop_path = resolve(spark, pattern)
    if not fs.globStatus(hadoop_path):
        return None
    # The `binaryFile` source only lists the files as long as the `content` column is not selected.
    listing = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    count, digest = listing.agg(F.count("*"), F.hex(bit_xor(file_hash))).first()
    return f"{count}-{digest}" if count else None


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON metadata file, creating its parent directory if needed."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(note, indent=2).encode()))
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON metadata file written by `write_note`. Return None if it is missing or truncated."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
