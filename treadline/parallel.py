"""Helpers for running independent Spark jobs concurrently and distributing this library to executors."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@cache
def ship_library(context: SparkContext) -> None:
    """Make this library importable on Python workers, unless it was loaded from an archive that Spark distributes."""
    package_dir = Path(__file__).resolve().parent
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        context.addPyFile(str(archive_path))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to all items concurrently, improving cluster utilisation for jobs with many short stages."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def chunk_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items totalling at most `max_size`. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        if chunk and chunk_size + size_of(item) > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += size_of(item)
    if chunk:
        yield chunk
