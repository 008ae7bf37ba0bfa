"""Storage layer for reading and writing tables by name."""

from __future__ import annotations

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import resolve_hadoop_path, run_concurrently, new_scratch_path
from tallyhouse.sources.frames import as_struct, to_struct_type
from tallyhouse.sources.schemas import check_schema

# By default, the JSON writer omits null fields and truncates timestamps to milliseconds.
# Other formats ignore these options.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Store(ABC):
    """Base class for backends that store tables by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table with the given schema."""

    @abstractmethod
    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""

    @abstractmethod
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, creating it if necessary."""

    @abstractmethod
    def address(self, name: str) -> str:
        """Return a canonical URI that identifies the table across store instances."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if only partially written."""

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back."""
        writes = [partial(self.overwrite, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))


class FolderStore(Store):
    """A store that keeps tables at ``ROOT/NAME.FORMAT`` on any file system Spark can access.

    Inputs and outputs share this layout, so one job's output directory can be another's source.
    ``compression`` sets the codec for writes; reads detect it automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        super().__init__(spark)
        self.root = os.fspath(root).rstrip("/")
        self.file_format = file_format
        self.compression = compression

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.root}/{name}.{self.file_format}"

    def private(self, job: str) -> FolderStore:
        """Return a nested store for a job's internal state, separate from published tables."""
        return FolderStore(self.spark, f"{self.root}/work/{job}")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self._load(self.path(name), schema)

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return to_struct_type(self.spark, [], schema)

    def stored_schema(self, name: str) -> StructType:
        """Return the schema inferred from the table's files."""
        return self.spark.read.format(self.file_format).load(self.path(name)).schema

    def check_input(self, table: str) -> None:
        """Raise ``SchemaMismatchError`` unless the table's files contain every declared field.

        JSON has no embedded schema, so types are not compared; mistyped values fail at read time.
        """
        check_schema(
            table, self.stored_schema(table), with_types=self.file_format != "json"
        )

    def overwrite(
        self, name: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        writer = self._writer(df).partitionBy(*folders_by)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").save(
            self.path(name)
        )
        return self.read(name, df.drop(*folders_by).schema)

    def append(self, name: str, df: DataFrame) -> None:
        # Write each append to its own directory. In a shared one, the next commit would also
        # publish task files left by a killed job. Unpartitioned tables keep their flat layout,
        # because Spark ignores top-level data files once a partition directory exists.
        target_dir = self.path(name)
        if not self._has_loose_files(name):
            target_dir += f"/part={uuid.uuid4()}"
        self._writer(df).mode("append").save(target_dir)

    def upsert_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite only the partitions whose ``column`` values appear in ``df``.

        The operation is idempotent, so it is safe to retry.
        """
        writer = self._writer(df).partitionBy(column)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            self.path(name)
        )

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite the ``column=value`` partition with ``df``, even if ``df`` is empty."""
        writer = self._writer(df).mode("overwrite")
        writer.save(f"{self.path(name)}/{column}={value}")

    def read_partition(
        self, name: str, schema: str, column: str, value: int
    ) -> DataFrame:
        """Read the ``column=value`` partition written by ``replace_partition``."""
        return self._load(f"{self.path(name)}/{column}={value}", schema)

    def read_partitions(
        self, name: str, schema: str, column: str, values: Iterable[int]
    ) -> DataFrame:
        """Read the partitions for the given ``column`` values, skipping any that do not exist."""
        fs, _ = resolve_hadoop_path(self.spark, self.path(name))
        paths = (f"{self.path(name)}/{column}={value}" for value in values)
        existing = [
            path
            for path in paths
            if fs.exists(resolve_hadoop_path(self.spark, path)[1])
        ]
        return (
            self._load(existing, schema)
            if existing
            else to_struct_type(self.spark, [], schema)
        )

    def address(self, name: str) -> str:
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.exists(path)

    def is_single_file(self, name: str) -> bool:
        """Return whether the table is a single file rather than an appendable directory."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def is_complete(self, name: str) -> bool:
        """Return whether the last ``overwrite`` completed, based on the ``_SUCCESS`` marker."""
        fs, marker = resolve_hadoop_path(self.spark, f"{self.path(name)}/_SUCCESS")
        return fs.exists(marker)

    def has_files(self, name: str) -> bool:
        """Return whether the table has any data files."""
        return bool(self.read(name, "unread string").inputFiles())

    def modified(self, name: str) -> int:
        """Return the modification time of the table's file or directory, in epoch milliseconds."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.getFileStatus(path).getModificationTime()

    def version(self, name: str) -> str:
        """Return a metadata fingerprint that changes with the table's files. No rows are read."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        summary = fs.getContentSummary(path)
        modified_at = self.modified(name)
        return f"{self.path(name)} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def write_note(self, name: str, text: str) -> None:
        """Write a small sidecar text file, such as a progress marker, alongside the tables."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.root}/{name}.txt")
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Return the text written by ``write_note``, or ``None`` if the file does not exist."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.root}/{name}.txt")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def _has_loose_files(self, name: str) -> bool:
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path(name)}/*.{self.file_format}"
        )
        return bool(fs.globStatus(pattern))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(**_LOSSLESS_JSON)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _load(self, location: str | list[str], schema: StructType | str) -> DataFrame:
        struct = as_struct(schema)
        reader = self.spark.read.format(self.file_format).schema(struct)
        return reader.option("mode", "FAILFAST").load(location).select(*struct.names)


Location = str | os.PathLike | Store


def open_store(spark: SparkSession, location: Location | None) -> Store:
    """Open the store at ``location``, or an empty store in the shared directory if it is None."""
    if isinstance(location, Store):
        return location
    return FolderStore(
        spark, new_scratch_path(spark, "results") if location is None else location
    )


def open_folder(spark: SparkSession, location: Location | None) -> FolderStore:
    """Like ``open_store``, but require a ``FolderStore`` for jobs that need file-level access."""
    store = open_store(spark, location)
    if not isinstance(store, FolderStore):
        raise TypeError(
            f"this job needs a folder of tables, not a {type(store).__name__}"
        )
    return store


def open_separate_output(
    spark: SparkSession, source: Location, output: Location | None
) -> Store:
    """Open the output store for a rewritten vote table, refusing to overwrite the source table."""
    source_store = open_store(spark, source)
    output_store = open_store(spark, output)
    if output_store.address("votes") == source_store.address(
        "votes"
    ) and output_store.exists("votes"):
        raise ValueError(
            "the new vote table needs an output location other than the source"
        )
    return output_store
