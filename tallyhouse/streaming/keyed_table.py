"""A bucketed table that streaming jobs update by rewriting only the buckets a batch affects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import FolderStore

_BUCKET_COLUMN = "bucket"


class KeyedTable:
    """A table hash-partitioned on ``key`` into a fixed number of bucket directories.

    The table is kept in ``store``. The latest batch's updated buckets are staged in ``work``
    before they replace the old ones, so an interruption at any point loses no data.
    """

    def __init__(
        self,
        store: FolderStore,
        work: FolderStore,
        name: str,
        schema: str,
        key: str,
        num_buckets: int,
    ) -> None:
        self._store, self._work = store, work
        self._name = name
        self._schema = schema
        self._key = key
        self._buckets = num_buckets

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._store.read_or_empty(self._name, self._schema)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets of the given keys, without listing any other bucket."""
        bucket_ids = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        return self._store.read_partitions(
            self._name, self._schema, _BUCKET_COLUMN, bucket_ids
        )

    def create(self, df: DataFrame) -> DataFrame:
        """Write the whole table and return it as stored."""
        return self._store.overwrite(
            self._name, self._laid_out(df), folders_by=[_BUCKET_COLUMN]
        )

    def update(
        self,
        batch_id: int,
        keys: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the buckets of ``keys`` by applying ``update_fn``, and return their new rows.

        A replayed batch republishes its staged result instead of applying the update twice.
        ``update_fn`` must not remove all rows from a bucket.
        """
        staging_table = f"{self._name}_revision"
        if self._work.read_note(staging_table) != str(batch_id):
            self._work.overwrite(staging_table, update_fn(self.read_around(keys)))
            self._work.write_note(staging_table, str(batch_id))
        staged_df = self._work.read(staging_table, self._schema)
        self._store.upsert_partitions(
            self._name, self._laid_out(staged_df), _BUCKET_COLUMN
        )
        return staged_df

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).alias(_BUCKET_COLUMN)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Range-partition rows to limit files per bucket while spreading hot keys across tasks."""
        return df.select("*", self._bucket()).repartitionByRange(
            _BUCKET_COLUMN, F.hash(*df.columns)
        )
