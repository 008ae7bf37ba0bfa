"""Run the vote count against a document database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.count.election import (
    build_count_phases,
    get_row_counts,
    summarize_ballots,
)
from tallyhouse.session import drops_spent_stages, materialize, run_concurrently
from tallyhouse.sources.documents import store_from_environment
from tallyhouse.sources.inputs import flatten
from tallyhouse.sources.schemas import DOCUMENT
from tallyhouse.sources.store import Location, Store, open_store


@drops_spent_stages
def document_store_sync(spark: SparkSession, source: Location) -> DataFrame:
    """Tally the ``votes`` collection of a document store and overwrite its result collections.

    The endpoint and credentials come from the ``TALLYHOUSE_STORE_*`` environment variables;
    ``source`` provides only the elector and state lookup tables. Returns each collection's row
    count.
    """
    return sync_results(store_from_environment(spark), open_store(spark, source))


def sync_results(database: Store, lookup_store: Store) -> DataFrame:
    """Run the full count pipeline, using ``database`` as both vote source and result sink.

    Votes are read once, so all results use the same snapshot even with concurrent inserts.
    """
    summary = materialize(summarize_ballots(flatten(database.read("votes", DOCUMENT))))
    for phase in build_count_phases(lambda: summary, lookup_store, database):
        run_concurrently(database.spark, [step.run for step in phase])
    return get_row_counts(database)
