"""Helpers for reading input tables and flattening nested documents into ballots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import (
    DOCUMENT,
    INPUT_TABLES,
    LEAF_PATHS,
    RESULT_TABLES,
    SchemaMismatchError,
    check_schema,
)
from tallyhouse.sources.store import FolderStore, Location, Store, open_store

# Metadata columns added at ingestion. Raw database documents do not have them.
_STORAGE_COLUMNS = ("vote_id", "inserted_at")

# Tables known to have every declared field: address -> modification time when validated.
_complete_schema_cache: dict[str, int] = {}


def read_input(spark: SparkSession, source: Location, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    Files with an embedded schema must contain every declared field, or ``SchemaMismatchError`` is
    raised. Votes may omit vote_id and inserted_at, but jobs that use those columns will then fail.
    """
    store = open_store(spark, source)
    df = store.read(table, INPUT_TABLES[table])
    for column in _check_input_columns(store, table):
        error_message = (
            f"this job needs a {column} on every vote; run import_store_documents first"
        )
        df = df.withColumn(column, F.coalesce(column, F.raise_error(error_message)))
    return df


def check_result(store: Store, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless the result table exists with all its columns."""
    if not store.exists(table):
        raise SchemaMismatchError(f"table {table} has not been published")
    if isinstance(store, FolderStore):
        store.check_input(table)


def read_result(store: Store, table: str) -> DataFrame:
    """Read an upstream job's result table with its declared schema."""
    return store.read(table, RESULT_TABLES[table])


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten the nested document into sixteen string columns, leaving the values unchanged.

    Other columns are preserved. With columnar files, unused leaf fields are pruned from the scan.
    """
    other_columns = [
        f"`{name}`" for name in documents.columns if name not in DOCUMENT.names
    ]
    leaf_columns = [f"{path} AS {name}" for name, path in LEAF_PATHS.items()]
    return documents.selectExpr(*other_columns, *leaf_columns)


def read_ballots(spark: SparkSession, source: Location) -> DataFrame:
    """Read the votes, flattened to vote_id, inserted_at and the sixteen leaf fields."""
    return flatten(read_input(spark, source, "votes"))


def read_electors(spark: SparkSession, source: Location) -> DataFrame:
    """Read the number of electors for each state."""
    return read_input(spark, source, "state_electors")


def read_weights(spark: SparkSession, source: Location) -> DataFrame:
    """Read each state's historical two-party weights, or no rows if the table is missing."""
    return open_store(spark, source).read_or_empty(
        "state_weights", INPUT_TABLES["state_weights"]
    )


def _check_input_columns(store: Store, table: str) -> list[str]:
    """Validate the file schema, if any, and return the optional columns that may be missing."""
    optional = list(_STORAGE_COLUMNS) if table == "votes" else []
    if not isinstance(store, FolderStore) or store.file_format == "json":
        return optional
    address = store.address(table)
    modified_at = store.modified(table)
    if _complete_schema_cache.get(address) == modified_at or not store.has_files(table):
        return []
    stored_schema = store.stored_schema(table)
    check_schema(table, stored_schema, optional=optional)
    missing_columns = [
        column for column in optional if column not in stored_schema.names
    ]
    if not missing_columns:
        _complete_schema_cache[address] = modified_at
    return missing_columns
