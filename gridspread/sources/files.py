"""File system utilities for any path scheme, built on Spark's Hadoop client."""

import bisect
import json
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children."""
    file_system, hadoop_path = _get_file_system_and_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path, then rename it so readers never see a partial write."""
    file_system, temp_path = _get_file_system_and_path(
        spark, f"{path}.{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    file_system.rename(temp_path, _get_file_system_and_path(spark, path)[1])


class Journal:
    """An append-only log of small, sequentially numbered JSON files. Lookups never list the folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index}.json"

    def __len__(self) -> int:
        def is_missing(index: int) -> bool:
            return not exists(self._spark, self._path(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def newest_first(self) -> Iterator[dict]:
        return (
            json.loads(read_text(self._spark, self._path(index)))
            for index in reversed(range(len(self)))
        )

    def newest(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        return next(self.newest_first(), {})

    def append(self, **record) -> None:
        write_text(self._spark, self._path(len(self)), json.dumps(record))


class OwnedFolder:
    """A folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        file_system, hadoop_path = _get_file_system_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
