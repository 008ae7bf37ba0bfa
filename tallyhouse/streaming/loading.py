"""Streaming ingestion of vote documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.plans.ingest.load import (
    exclude_stored_messages,
    store_messages,
    read_stored_messages,
)
from tallyhouse.sources.store import Location
from tallyhouse.streaming.live import (
    LARGE_STATE_SETTINGS,
    LiveJob,
    foreach_batch_writer,
    batch_time,
)

_CONTENT_COLUMNS = ("batch_id", "received_at", "payload")
_INITIAL_IDS_TABLE = "inherited_ids"


def stream_load_votes(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each incoming message exactly once into ``votes`` or ``quarantined_messages``.

    Seen ids are kept in the state store, so duplicates are dropped however late they arrive and
    batch cost does not grow with the data already loaded. The output is append-only, so other
    streaming jobs can consume it. Returns the load statistics for each delivered batch.
    """
    job = LiveJob(spark, "stream_load_votes", source, output, every)

    def load_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        messages = _deduplicate_new_messages(batch_df)
        # Only a retried micro-batch can have been partially written.
        if job.work.read_note("begun") == str(micro_batch_id):
            messages = exclude_stored_messages(messages, job.output)
        else:
            job.work.write_note("begun", str(micro_batch_id))
        store_messages(messages, job.output)

    deliveries = _with_known_ids(
        job.gradual_arrivals("vote_feed"), _stream_initial_ids(job)
    )
    job.run(
        LARGE_STATE_SETTINGS,
        messages=foreach_batch_writer(deliveries, "update", load_batch),
    )

    is_loaded = F.col("status") == "loaded"
    batches = read_stored_messages(job.output).groupBy("batch_id")
    return batches.agg(
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(~is_loaded).alias("quarantined"),
        F.count_if(is_valid()).alias("valid_votes"),
    )


def _stream_initial_ids(job: LiveJob) -> DataFrame:
    """Stream the message ids stored before the job's first run, all in the first micro-batch."""
    if not job.work.is_complete(_INITIAL_IDS_TABLE):
        job.work.overwrite(
            _INITIAL_IDS_TABLE, read_stored_messages(job.output).select("message_id")
        )
    return job.spark.readStream.schema("message_id bigint").parquet(
        job.work.path(_INITIAL_IDS_TABLE)
    )


def _with_known_ids(feed: DataFrame, initial_ids: DataFrame) -> DataFrame:
    """Union each batch's messages with an ``is_known`` marker row for each id already seen.

    Streaming ``dropDuplicates`` would shuffle every copy of a message to one task. Partial
    aggregation combines them first, so a heavily repeated message does not cause skew.
    """
    backdated_ids = initial_ids.withColumn("seen_at", F.timestamp_seconds(F.lit(0)))
    grouped_ids = backdated_ids.union(feed.select("message_id", batch_time())).groupBy(
        "message_id"
    )
    known_ids = grouped_ids.agg(
        (F.min("seen_at") < F.max("seen_at")).alias("is_known")
    ).filter("is_known")
    return feed.unionByName(known_ids, allowMissingColumns=True)


def _deduplicate_new_messages(deliveries: DataFrame) -> DataFrame:
    agg_exprs = [
        F.any_value(name, True).alias(name) for name in (*_CONTENT_COLUMNS, "is_known")
    ]
    return (
        deliveries.groupBy("message_id")
        .agg(*agg_exprs)
        .filter("is_known IS NULL")
        .drop("is_known")
    )
