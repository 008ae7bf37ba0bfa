"""Shared utilities for streaming jobs: file sources, checkpointing and query lifecycle."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.session import (
    get_bucket_rows,
    materialize,
    get_shuffle_partitions,
    temporary_stages,
)
from tallyhouse.sources.inputs import flatten, read_input
from tallyhouse.sources.schemas import INPUT_TABLES, LEAF_PATHS, prune_schema
from tallyhouse.sources.store import FolderStore, Location, open_folder
from tallyhouse.streaming.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Keep state that grows with the number of ballots on disk rather than on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_ROWS_PER_REPLAY_FILE = 50_000
_POLL_SECONDS = 1


class SourceRewrittenError(RuntimeError):
    """Raised when a single-file table changes after a streaming job has started reading it."""


class LiveJob:
    """A streaming job that reads from a source folder and writes to an output folder."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Location,
        output: Location | None,
        every: str | None = None,
    ) -> None:
        self.spark = spark
        self.source = open_folder(spark, source)
        self.output = open_folder(spark, output)
        self.work = self.output.private(name)
        self.every = every
        self._followed: set[str] = set()

    def arrivals(self, table: str) -> DataFrame:
        """Stream an input table directly from the source, using its declared schema."""
        self._follow(table)
        return self._watch(self.source, table)

    def gradual_arrivals(
        self, table: str, field_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``arrivals``, but stream even a single-file table in several micro-batches.

        The file is replayed from a copy split into smaller files; ``field_paths`` prunes that copy
        to the required fields.
        """
        if not self.source.is_single_file(table):
            return self.arrivals(table)
        self._follow(table)
        schema = INPUT_TABLES[table]
        self._cut_into_files(
            table, prune_schema(schema, field_paths) if field_paths else schema
        )
        return self._watch(self.work, table)

    def ballots(self, *columns: str, table: str = "votes") -> DataFrame:
        """Stream the table's documents, flatten them and select the given columns."""
        field_paths = [LEAF_PATHS.get(column, column) for column in columns]
        return flatten(self.gradual_arrivals(table, field_paths)).select(*columns)

    def keyed_table(
        self, store: FolderStore, name: str, schema: str, key: str
    ) -> KeyedTable:
        """Return a bucketed table in the job's output or working store.

        The bucket count is fixed on the job's first run: one bucket per ``get_bucket_rows`` votes
        present at that time, and at least one per shuffle partition.
        """
        if not self.work.read_note("buckets"):
            num_votes = read_input(self.spark, self.source, "votes").count()
            num_buckets = max(
                num_votes // get_bucket_rows(self.spark),
                get_shuffle_partitions(self.spark),
            )
            self.work.write_note("buckets", str(num_buckets))
        return KeyedTable(
            store, self.work, name, schema, key, int(self.work.read_note("buckets"))
        )

    def run(
        self, settings: Mapping[str, str] | None = None, **writers: DataStreamWriter
    ) -> None:
        """Run the named writers concurrently, each with its own checkpoint location.

        Blocks until all queries terminate. If one fails, the others are stopped too.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        queries = []
        try:
            with _session_settings(self.spark, settings or {}):
                for name, writer in writers.items():
                    checkpoint_dir = f"{self.work.root}/progress/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                self._check_unchanged()
        finally:
            for query in queries:
                query.stop()

    def _follow(self, table: str) -> None:
        """Validate an input's schema and, if it is a single file, pin the job to its version."""
        read_input(self.spark, self.source, table)
        version_key = f"{table}_version"
        if not self.work.read_note(version_key) and self.source.is_single_file(table):
            self.work.write_note(version_key, self.source.version(table))
        if self.work.read_note(version_key):
            self._followed.add(table)
        self._check_unchanged()

    def _check_unchanged(self) -> None:
        """Raise if a pinned file changed: a stream reads each file once and would miss new rows."""
        for table in self._followed:
            if self.work.read_note(f"{table}_version") != self.source.version(table):
                raise SourceRewrittenError(
                    f"{self.source.path(table)} has changed since this job first read it;"
                    " deliver new rows as new files in a folder, or start with a new output"
                )

    def _watch(self, store: FolderStore, table: str) -> DataFrame:
        """Open a file stream, splitting any backlog into batches so that results appear early."""
        schema = INPUT_TABLES[table]
        location = store.path(table)
        if store.is_single_file(table):
            # The file source accepts a directory or a glob pattern, but not a plain file path.
            location = f"{store.root}/{{{table}}}.{store.file_format}"
        files_per_batch = _MAX_FILES_PER_BATCH
        if not self.every:
            num_files = len(store.read(table, schema).inputFiles())
            files_per_batch = min(
                math.ceil(num_files / _BACKLOG_BATCHES) or 1, files_per_batch
            )
        reader = self.spark.readStream.format(store.file_format).schema(schema)
        return reader.options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            # By default, files over a week older than the newest file would be ignored.
            maxFileAge="36500d",
            mode="FAILFAST",
        ).load(location)

    def _cut_into_files(self, table: str, schema: StructType) -> None:
        if self.work.is_complete(table):
            return
        df = self.source.read(table, schema)
        rows_per_file = min(
            math.ceil(df.count() / _BACKLOG_BATCHES), _ROWS_PER_REPLAY_FILE
        )
        writer = df.write.option("maxRecordsPerFile", rows_per_file).mode("overwrite")
        writer.parquet(self.work.path(table))


def batch_time() -> Column:
    """Return the micro-batch start time. It is checkpointed, so a replay gets the same value."""
    return F.current_timestamp()


def foreach_batch_writer(
    stream: DataFrame, output_mode: str, publish: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each batch and its id to ``publish``, which must be idempotent.

    Intermediate tables are dropped after each batch, so long-running jobs do not accumulate them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            publish(batch_df, batch_id)
        log.info("batch %d is published", batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def complete_mode_writer(
    aggregate: DataFrame, publish: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that passes the complete running aggregate to ``publish`` after each batch.

    The result is materialized first. On overwrite, Spark clears a table before computing the new
    rows, which would leave readers without data for the duration of the batch.
    """
    return foreach_batch_writer(
        aggregate, "complete", lambda df, _: publish(materialize(df))
    )


class BatchLog:
    """A table with one partition per micro-batch.

    A batch writes only what it changed. A replayed batch reads the same data as its first attempt
    and overwrites its own partition, so nothing is counted twice.
    """

    def __init__(self, store: FolderStore, name: str, schema: str) -> None:
        self._store = store
        self._name = name
        self._schema = schema

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a batch's partition, which must exist, without listing any other partition."""
        return self._store.read_partition(self._name, self._schema, "batch", batch_id)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite a batch's partition and return the stored rows."""
        self._store.replace_partition(self._name, df, "batch", batch_id)
        return self.read_batch(batch_id)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings only while queries start. Each query keeps its own copy of them."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
