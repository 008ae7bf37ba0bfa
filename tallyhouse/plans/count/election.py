"""End-to-end vote counting pipeline.

The votes are scanned once to build a summary with one row per state, party and gender. Every
result table is derived from that summary or from an upstream result table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import age, is_valid
from tallyhouse.operators.tally import roll_up_tally
from tallyhouse.plans.count.electoral import announce_totals, publish_elector_totals
from tallyhouse.plans.count.results_map import publish_map
from tallyhouse.plans.count.states import publish_state_results
from tallyhouse.plans.demographics.statistics import (
    AGE_TABLES,
    GENDER_TABLES,
    age_sums,
    publish_ages,
    publish_genders,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.inputs import read_ballots, read_electors, read_input
from tallyhouse.sources.outbox import OUTBOX, read_outbox
from tallyhouse.sources.schemas import RESULT_TABLES
from tallyhouse.sources.store import FolderStore, Location, Store, open_folder

log = logging.getLogger(__name__)

_INPUT_TABLES = ("votes", "state_electors", "state_lookup")
_SUMMARY_TABLE = "ballot_summary"
_SUMMARY_SCHEMA = """
    state string, party string, gender string,
    ballots bigint, votes bigint, age_sum bigint, ages bigint
"""


class Step(NamedTuple):
    """A pipeline step and the tables it overwrites or appends to."""

    name: str
    tables: tuple[str, ...]
    run: Callable[[], object]
    appends: tuple[str, ...] = ()


def election_run(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Publish all result tables and queue the announcement, resuming any interrupted run.

    A step is skipped only if it completed on the same input files and its outputs are unchanged,
    so modified votes or tables overwritten by another job always trigger a recompute.
    ``stop_after`` names a step whose phase is the last to run, for example to inspect the totals
    before they are announced. Returns each table's row count.
    """
    input_store = open_folder(spark, source)
    store = open_folder(spark, output)
    for table in _INPUT_TABLES:
        input_store.check_input(table)
    work = store.private("election_run")
    phases = build_count_phases(
        partial(work.read, _SUMMARY_TABLE, _SUMMARY_SCHEMA), input_store, store
    )
    step_names = [step.name for phase in phases for step in phase]
    if stop_after not in (None, *step_names):
        raise ValueError(f"stop_after must be one of {step_names}")

    def write_summary() -> None:
        work.overwrite(
            _SUMMARY_TABLE, summarize_ballots(read_ballots(spark, input_store))
        )

    version = "\n".join(input_store.version(table) for table in _INPUT_TABLES)
    _run_unless_finished(
        Step(_SUMMARY_TABLE, (_SUMMARY_TABLE,), write_summary), work, work, version
    )
    for phase in phases:
        run_concurrently(
            spark,
            [partial(_run_unless_finished, s, store, work, version) for s in phase],
        )
        if stop_after in (step.name for step in phase):
            break
    return get_row_counts(store)


def restart_drill(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Test recovery by stopping the pipeline midway and resuming it."""
    store = open_folder(spark, output)
    election_run(spark, source, store, stop_after="age_statistics")
    return election_run(spark, source, store)


def summarize_ballots(ballots: DataFrame) -> DataFrame:
    """Aggregate ballots by state, party and gender into additive measures for downstream steps."""
    grouped = ballots.withColumn("age", age()).groupBy("state", "party", "gender")
    return grouped.agg(
        F.count("*").alias("ballots"),
        F.count_if(is_valid()).alias("votes"),
        *age_sums(),
    )


def build_count_phases(
    read_summary: Callable[[], DataFrame], lookup_store: Store, store: Store
) -> list[list[Step]]:
    """Build the pipeline steps, grouped into phases that depend only on earlier phases' tables.

    ``read_summary`` reads the stored output of ``summarize_ballots``.
    """
    electors = read_electors(store.spark, lookup_store)
    state_lookup = read_input(store.spark, lookup_store, "state_lookup")

    def publish_states() -> DataFrame:
        return publish_state_results(
            roll_up_tally(read_summary().filter("votes > 0"), ["state"]), store
        )

    def publish_totals() -> DataFrame:
        return publish_elector_totals(electors, store)

    return [
        [
            Step("state_results", ("election_results",), publish_states),
            Step(
                "age_statistics",
                AGE_TABLES,
                lambda: publish_ages(read_summary(), store),
            ),
            Step(
                "gender_statistics",
                GENDER_TABLES,
                lambda: publish_genders(read_summary(), store),
            ),
        ],
        [
            Step("electoral_tally", ("election_results_out",), publish_totals),
            Step("map_table", ("map_table",), lambda: publish_map(state_lookup, store)),
        ],
        [Step("announcement", (), lambda: announce_totals(store), appends=(OUTBOX,))],
    ]


def get_row_counts(store: Store) -> DataFrame:
    """Return (table_name, row_count) for each stored result table and the outbox."""
    tables = {
        name: store.read_or_empty(name, schema)
        for name, schema in RESULT_TABLES.items()
    }
    tables[OUTBOX] = read_outbox(store)
    zero_counts = to_struct_type(
        store.spark, [(name, 0) for name in tables], "table_name string, n int"
    )
    row_markers = [
        table.select(F.lit(name), F.lit(1)) for name, table in tables.items()
    ]
    by_table = reduce(DataFrame.union, row_markers, zero_counts).groupBy("table_name")
    return by_table.agg(F.sum("n").alias("row_count"))


def _run_unless_finished(
    step: Step, store: FolderStore, work: FolderStore, version: str
) -> None:
    def compute_fingerprint() -> str:
        existing_tables = filter(store.exists, (*step.tables, *step.appends))
        return "\n".join([version, *map(store.version, existing_tables)])

    outputs_complete = all(map(store.is_complete, step.tables))
    if outputs_complete and work.read_note(step.name) == compute_fingerprint():
        log.info("%s is up to date", step.name)
        return
    log.info("running %s", step.name)
    work.write_note(step.name, "started")
    step.run()
    work.write_note(step.name, compute_fingerprint())
