"""Corpus table loading and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.store import Location, open_folder

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 1024 * 1024
_MIN_REPARTITION_BYTES = 3 * 1024 * 1024
_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, source: Location, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings`` or ``labels`` table."""
    store = open_folder(spark, source)
    return spark.read.format(store.file_format).load(store.path(table_name))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate input size in bytes from plan statistics; returns a very large value if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for the scan to use them all.

    Only the physical layout changes, and at most a few megabytes per core are shuffled.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        <= estimate_input_bytes(docs)
        <= num_cores * _SMALL_BYTES_PER_CORE
    ):
        return docs
    return docs.repartition(num_cores, "doc_id").sortWithinPartitions("doc_id", "text")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    By default, a text batch is tens of megabytes and each task holds several off-heap copies.
    The setting must remain in place because Spark only reads it when an action runs.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, _ARROW_BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def digest(content: Column | str) -> Column:
    """Return a 16-byte content hash for matching duplicates without shuffling the full text."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def pack_original_columns(docs: DataFrame) -> DataFrame:
    """Return (original, text), nesting the input columns in a struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("original"), text_or_empty())


def restore_original_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo ``pack_original_columns`` and append ``results``, replacing columns of the same name."""
    original_names = df.schema["original"].dataType.names
    passthrough_cols = [
        F.col("original")[name].alias(name)
        for name in original_names
        if name.lower() not in results
    ]
    # Apply final aliases in a separate select so lambdas cannot mistake them for working columns.
    temp_cols = (
        column.alias(f"result_{i}") for i, column in enumerate(results.values())
    )
    result_cols = (F.col(f"result_{i}").alias(name) for i, name in enumerate(results))
    return df.select("original", *temp_cols).select(*passthrough_cols, *result_cols)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may inline a column into a higher-order function's lambda, re-evaluating it for
    every array element. Wrapping the columns in a generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def literal_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant-folded array from one string literal, avoiding an expression per element."""
    return F.split(F.lit(",".join(map(repr, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), body), 0)


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array column; empty if ``stop`` is not positive."""
    indices = F.sequence(F.lit(0), stop - 1, F.lit(step))
    return F.when(stop > 0, indices).otherwise(F.array().cast("array<int>"))
