"""Atomic commits for tables stored as plain Parquet files.

Parquet has no transactions, and overwriting a directory deletes the old data before the new data is durable. Instead,
a job writes new files alongside the old ones and then publishes a versioned manifest listing the table's files:

    <table>/data/<write id>/part-*.parquet
    <table>/versions/<number>/manifest.json

Readers use the highest version. Publishing the manifest commits the write; leaving it unpublished rolls it back.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, substring_index
from pyspark.sql.types import StructType

from billstrata.errors import ConcurrentCommit
from billstrata.sources.files import FileSystemClient, list_files, read_files
from billstrata.sources.schemas import TableSpec

# The column added by `Snapshot.read_tagged`, holding a short hash of each row's file path.
FILE_TAG = "_file"
# The table property listing the external files already imported, including any that have since been rewritten.
IMPORTED_FILES_KEY = "taken_files"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. `properties` holds metadata that is committed atomically with the data."""

    spark: SparkSession
    version: int
    schema: StructType
    files: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.version > 0 or bool(self.files)

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read this snapshot, or only the given subset of its files."""
        return read_files(
            self.spark, self.files if files is None else files, self.schema
        )

    def read_tagged(self) -> DataFrame:
        """Read this snapshot with a `FILE_TAG` column. Filtering on it prunes whole files without opening them."""
        tag = crc32(substring_index("_metadata.file_path", "/", -2))
        return read_files(self.spark, self.files, self.schema, **{FILE_TAG: tag})

    def tagged(self, tags: Iterable[int]) -> list[str]:
        """Return the files with the given `FILE_TAG` values. On a hash collision, all matching files are returned."""
        requested_tags = set(tags)
        tags_by_uri = {
            uri: zlib.crc32("/".join(uri.split("/")[-2:]).encode())
            for uri in self.files
        }
        if not requested_tags <= set(tags_by_uri.values()):
            raise ValueError("a file tag does not belong to this version of the table")
        return [uri for uri, tag in tags_by_uri.items() if tag in requested_tags]

    def last_id(self, column: str = "id") -> int:
        """Return the highest id assigned so far. Each commit records it, so only the initial load needs a scan."""
        if "last_id" in self.properties or not self.files:
            return self.properties.get("last_id", 0)
        return self.read().agg(F.max(column)).collect()[0][0] or 0


# Called with the table name and the new snapshot just before it is published. Raising aborts the commit.
PreCommitHook = Callable[[str, Snapshot], None]


class Table:
    """A versioned table in a directory. `origin` returns the snapshot before the first commit, empty by default.

    `plain_files` lists externally written files. Any that arrive later are included in the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        origin: Callable[[], Snapshot] | None = None,
        gate: PreCommitHook | None = None,
        plain_files: Callable[[], tuple[str, ...]] = tuple,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._origin = origin or (lambda: Snapshot(spark, 0, spec.initial_schema))
        self._gate = gate
        self._plain_files = plain_files
        self._files = FileSystemClient(spark)

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}/manifest.json"

    def latest_version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so a binary search avoids a directory listing."""
        low, high = 0, 1
        while self._files.exists(self._manifest(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, by default the latest. Snapshots are isolated from later commits."""
        if version is None:
            latest = self.snapshot(self.latest_version())
            return self._with_arrivals(latest) if latest.version else latest
        if version == 0:
            return self._origin()
        manifest = json.loads(self._files.read(self._manifest(version)))
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self.spark,
            version,
            schema,
            tuple(manifest["files"]),
            manifest["properties"],
        )

    def _with_arrivals(self, latest: Snapshot) -> Snapshot:
        external_files = self._plain_files()
        imported_files = latest.properties.get(IMPORTED_FILES_KEY, external_files)
        new_files = sorted(set(external_files).difference(imported_files))
        updated_properties = {
            **latest.properties,
            IMPORTED_FILES_KEY: [*imported_files, *new_files],
        }
        if new_files and "last_id" in updated_properties:
            new_files_snapshot = Snapshot(
                self.spark, 0, latest.schema, tuple(new_files)
            )
            updated_properties["last_id"] = max(
                updated_properties["last_id"],
                new_files_snapshot.last_id(self.spec.names[0]),
            )
        return replace(
            latest, files=(*new_files, *latest.files), properties=updated_properties
        )

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def stage(self, df: DataFrame, partition_by: str | None = None) -> tuple[str, ...]:
        """Write a DataFrame to new files and return their URIs. The files are invisible to readers until committed.

        Replaced files stay on disk, so compression defaults to Zstandard unless the session configures another codec.
        """
        folder = f"{self.folder}/data/{uuid4().hex}"
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        df.write.parquet(folder, partitionBy=partition_by, compression=codec)
        return list_files(self.spark, folder, df.schema)

    def stage_file(self, content: bytes) -> str:
        """Like `stage`, but for a single, already serialized Parquet file."""
        path = f"{self.folder}/data/{uuid4().hex}.parquet"
        self._files.create(path, content)
        return self._files.uri(path)

    def commit(
        self,
        base: Snapshot,
        add: Iterable[str] = (),
        drop: Iterable[str] = (),
        schema: StructType | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Publish the version after `base`, or raise `ConcurrentCommit` if another job has already published it.

        Dropped files are removed from the manifest but stay on disk for readers of earlier versions.
        """
        dropped_files = set(drop)
        files = (*(uri for uri in base.files if uri not in dropped_files), *add)
        updated_properties = {**base.properties, **(properties or {})}
        snapshot = Snapshot(
            self.spark,
            base.version + 1,
            schema or base.schema,
            files,
            updated_properties,
        )
        if self._gate:
            self._gate(self.spec.name, snapshot)
        self._publish(snapshot)
        return snapshot

    def _publish(self, snapshot: Snapshot) -> None:
        # Renaming a directory onto an existing one never overwrites the manifest inside it, so when two writers
        # race, exactly one reads back its own manifest.
        writer_id = uuid4().hex
        manifest = {
            "writer": writer_id,
            "properties": snapshot.properties,
            "files": snapshot.files,
            "schema": snapshot.schema.jsonValue(),
        }
        content = json.dumps(manifest).encode()
        staging_dir = f"{self.folder}/drafts/{writer_id}"
        manifest_path = self._manifest(snapshot.version)
        if not self._files.exists(manifest_path):
            self._files.create(f"{staging_dir}/manifest.json", content)
            self._files.make_folder(f"{self.folder}/versions")
            self._files.rename(staging_dir, manifest_path.rsplit("/", 1)[0])
        if self._files.read(manifest_path) != content:
            raise ConcurrentCommit(
                f"another job wrote version {snapshot.version} of {self.spec.name} first"
            )
