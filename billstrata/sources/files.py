"""Small-file I/O through the Hadoop FileSystem API, which supports any path that Spark can read."""

import re
from collections.abc import Collection, Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class FileSystemClient:
    """File operations that Spark's readers and writers do not provide. None of them deletes files."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path, in the format used by `DataFrame.inputFiles`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def size(self, uri: str) -> int:
        """Return the size in bytes of the file at a percent-encoded URI."""
        fs, hadoop_path = self._locate(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if the path already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        fs.rename(hadoop_path, self._path(target))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def group_by_partition_root(
    uris: Iterable[str], columns: Collection[str]
) -> dict[str | None, list[str]]:
    """Group file paths by the base path of their Hive-style partitions, or None if not partitioned by any of `columns`."""
    paths_by_root: dict[str | None, list[str]] = {}
    for path in map(unquote, uris):
        root = path.rpartition("/")[0]
        partition_columns = set()
        while "=" in root.rpartition("/")[2]:
            root, _, partition_dir = root.rpartition("/")
            partition_columns.add(partition_dir.partition("=")[0])
        paths_by_root.setdefault(
            None if partition_columns.isdisjoint(columns) else root, []
        ).append(path)
    return paths_by_root


def read_files(
    spark: SparkSession,
    uris: Iterable[str],
    schema: StructType,
    **metadata_columns: Column,
) -> DataFrame:
    """Read the Parquet files at the given URIs, including partition column values from their directory names.

    `metadata_columns` adds columns of type long that are derived from `_metadata`.
    """

    def read_group(root: str | None, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **({"basePath": root} if root else {})
        )
        df = reader.parquet(*map(escape_glob, paths))
        df = df.withColumns(metadata_columns) if metadata_columns else df
        return (
            df.selectExpr(*(f"`{name}`" for name in (*schema.names, *metadata_columns)))
            if root
            else df
        )

    if paths_by_root := group_by_partition_root(uris, schema.names):
        return reduce(
            DataFrame.union, map(read_group, paths_by_root, paths_by_root.values())
        )
    column_types = {
        column.name: column.dataType.simpleString() for column in schema
    } | dict.fromkeys(metadata_columns, "long")
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in column_types.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def list_files(spark: SparkSession, path: str, schema: StructType) -> tuple[str, ...]:
    """Return the sorted URIs of the Parquet files at or under a path."""
    return tuple(
        sorted(spark.read.schema(schema).parquet(escape_glob(path)).inputFiles())
    )
