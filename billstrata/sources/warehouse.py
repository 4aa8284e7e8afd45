"""Directory-backed table catalog that all jobs read from and write to."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billstrata.errors import MissingTable
from billstrata.session import get_checkpoint_dir
from billstrata.sources.files import (
    FileSystemClient,
    list_files,
    escape_glob,
    read_files,
)
from billstrata.sources.schemas import TableSpec
from billstrata.sources.table import IMPORTED_FILES_KEY, PreCommitHook, Snapshot, Table


class Warehouse:
    """A collection of versioned tables under one root directory.

    A table is initialized from the plain Parquet file or directory `<name>.parquet`, if it exists. That source is
    read-only: jobs commit new versions under `<name>/`, which readers use from then on. Files added to the source
    directory later are imported into the table. `gate` is a pre-commit hook that runs on every version before it is
    published and can abort the commit by raising.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gate: PreCommitHook | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._gate = gate
        self._files = FileSystemClient(spark)

    def plain_path(self, spec: TableSpec) -> str:
        """Return the path of the table's plain (unversioned) Parquet source."""
        return f"{self.folder}/{spec.name}.parquet"

    def is_plain(self, spec: TableSpec) -> bool:
        """Return whether the table has no committed versions yet."""
        return self.table(spec).latest_version() == 0

    def table(self, spec: TableSpec) -> Table:
        """Return a writable handle to the table, which does not have to exist yet."""
        load_initial_snapshot = partial(self._origin, spec)
        list_plain_files = partial(self._plain_files, spec)
        return Table(
            self.spark,
            f"{self.folder}/{spec.name}",
            spec,
            load_initial_snapshot,
            self._gate,
            list_plain_files,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of the table with its declared schema. Columns not yet added are null."""
        table = self.table(spec)
        if table.latest_version() == 0:
            return self._read_origin(spec)
        return read_files(self.spark, table.snapshot().files, spec.schema)

    def read_tagged(self, spec: TableSpec) -> DataFrame:
        """Read the table like `read`, adding each row's `FILE_TAG`."""
        return Snapshot(
            self.spark, 0, spec.schema, tuple(self.read(spec).inputFiles())
        ).read_tagged()

    def snapshot(self, spec: TableSpec) -> Snapshot:
        """Return the table's current snapshot, raising `MissingTable` if the table does not exist."""
        snapshot = self.table(spec).snapshot()
        if not snapshot.exists:
            raise MissingTable(f"{self.folder} holds no table {spec.name}")
        return snapshot

    def branch(
        self,
        folder: str | None = None,
        without: Iterable[TableSpec] = (),
        gate: PreCommitHook | None = None,
    ) -> "Warehouse":
        """Create a zero-copy branch of this warehouse. Writes to the branch do not affect the parent.

        The branch is stored in `folder`, which defaults to a new directory under the cluster's checkpoint directory.
        Tables listed in `without` are not inherited.
        """
        folder = folder or f"{get_checkpoint_dir(self.spark)}/branch-{uuid4().hex}"
        return _WarehouseBranch(self, folder, {spec.name for spec in without}, gate)

    def _read_origin(self, spec: TableSpec) -> DataFrame:
        if not self._files.exists(self.plain_path(spec)):
            raise MissingTable(f"{self.folder} holds no table {spec.name}")
        return self.spark.read.schema(spec.schema).parquet(
            escape_glob(self.plain_path(spec))
        )

    def _plain_files(self, spec: TableSpec) -> tuple[str, ...]:
        path = self.plain_path(spec)
        return (
            list_files(self.spark, path, spec.schema)
            if self._files.exists(path)
            else ()
        )

    def _origin(self, spec: TableSpec) -> Snapshot:
        path = self.plain_path(spec)
        files = self._plain_files(spec)
        properties = {IMPORTED_FILES_KEY: list(files)}
        if not files:
            return Snapshot(self.spark, 0, spec.initial_schema, properties=properties)
        # Writers need the stored schema so that they neither drop undeclared columns nor add missing ones.
        stored_schema = self.spark.read.parquet(
            escape_glob(path), mergeSchema=True
        ).schema
        declared_schema = spec.schema
        if missing_columns := [
            name
            for name in spec.initial_schema.names
            if name not in stored_schema.names
        ]:
            raise ValueError(
                f"the files of {path} lack the columns {', '.join(missing_columns)}"
            )
        fields = [
            (
                declared_schema[field.name]
                if field.name in declared_schema.names
                else field
            )
            for field in stored_schema
        ]
        return Snapshot(self.spark, 0, StructType(fields), files, properties)


class _WarehouseBranch(Warehouse):
    """Copy-on-write branch that reads each table from its parent until the branch first writes to it."""

    def __init__(
        self,
        parent: Warehouse,
        folder: str,
        hidden_tables: set[str],
        gate: PreCommitHook | None,
    ):
        super().__init__(parent.spark, folder, gate)
        self._parent = parent
        self._hidden = hidden_tables

    def is_plain(self, spec: TableSpec) -> bool:
        return super().is_plain(spec) and (
            spec.name in self._hidden or self._parent.is_plain(spec)
        )

    def _read_origin(self, spec: TableSpec) -> DataFrame:
        return (
            super()._read_origin(spec)
            if spec.name in self._hidden
            else self._parent.read(spec)
        )

    def _origin(self, spec: TableSpec) -> Snapshot:
        if spec.name in self._hidden:
            return super()._origin(spec)
        return replace(self._parent.table(spec).snapshot(), version=0)
