"""Command-line interface: ``tallyhouse JOB --source FOLDER [--output FOLDER] [options]``.

Each job is a subcommand, with options and help generated from its signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans.analysis import allocations, geography, races
from tallyhouse.plans.corrections import history, merge
from tallyhouse.plans.count import (
    election,
    electoral,
    notifications,
    publication,
    refresh,
    results_map,
    states,
    sync,
)
from tallyhouse.plans.demographics import breakdowns, statistics
from tallyhouse.plans.estimates import audit_plan, samples, sketches
from tallyhouse.plans.ingest import dumps, extracts, load, rehearsal
from tallyhouse.plans.integrity import identities, polling_places, repeats, roll
from tallyhouse.plans.models import (
    classifiers,
    effects,
    forecasts,
    matching,
    projection,
    rejection_rates,
    reweighting,
    segments,
)
from tallyhouse.plans.quality import copies, feed_checks, state_names, validation
from tallyhouse.plans.timeline import hours, turning_points
from tallyhouse.session import build_session, temporary_stages
from tallyhouse.sources import united_states
from tallyhouse.sources.documents import store_from_environment
from tallyhouse.sources.store import FolderStore
from tallyhouse.streaming import activity, corrections, loading, repeat_alerts, results

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    election.election_run,
    election.restart_drill,
    states.state_results,
    states.party_shares_by_state,
    electoral.electoral_tally,
    electoral.electoral_tally_full,
    electoral.state_elector_awards,
    electoral.popular_vote,
    electoral.popular_vote_full,
    electoral.result_message,
    notifications.result_notifications,
    results_map.map_table,
    refresh.refresh_state_results,
    publication.publish_stored_results,
    sync.document_store_sync,
    statistics.voter_age,
    statistics.age_statistics,
    statistics.gender_statistics,
    breakdowns.age_quartiles,
    breakdowns.party_share_by_age_gender,
    breakdowns.electors_by_voter_group,
    load.load_votes,
    dumps.import_store_documents,
    extracts.votes_flat,
    extracts.export_public_ballots,
    extracts.ballot_secrecy_risks,
    rehearsal.rehearsal_votes,
    united_states.united_states_lookups,
    validation.validate_votes,
    validation.field_profile,
    copies.reloaded_votes,
    state_names.states_unmatched,
    state_names.repair_state_names,
    feed_checks.feed_schema_inference,
    feed_checks.feed_batch_audit,
    merge.apply_vote_changes,
    merge.recount_results,
    merge.correction_flows,
    history.vote_history,
    races.state_margins,
    races.tipping_point,
    races.swing_from_weights,
    allocations.proportional_electors,
    allocations.results_by_election,
    geography.results_rollup,
    geography.location_results,
    hours.hourly_turnout,
    hours.electoral_timeline,
    turning_points.lead_changes,
    turning_points.state_decision_points,
    roll.check_against_roll,
    roll.turnout_rates,
    repeats.repeat_voters,
    repeats.one_vote_per_voter_tally,
    repeats.crowded_addresses,
    identities.similar_voter_pairs,
    identities.voter_identity_clusters,
    polling_places.location_outliers,
    polling_places.location_peak_rates,
    samples.audit_sample,
    audit_plan.risk_limiting_audit,
    samples.quick_count,
    sketches.approx_distinct_voters,
    sketches.approx_reporting_delays,
    sketches.approx_frequent_values,
    projection.early_projection,
    forecasts.win_probabilities,
    reweighting.raked_party_shares,
    rejection_rates.smoothed_rejection_rates,
    effects.party_choice_effects,
    classifiers.party_choice_model,
    classifiers.invalid_vote_model,
    segments.location_segments,
    matching.voter_match_scores,
    loading.stream_load_votes,
    results.stream_tally,
    results.stream_state_results,
    results.stream_electoral_alerts,
    activity.stream_turnout_windows,
    activity.stream_location_sessions,
    repeat_alerts.stream_repeat_vote_alerts,
    corrections.stream_corrected_tally,
)

# Pass this instead of a directory to use the document store configured in the environment.
DOCUMENT_STORE = "store:"

_LOCATION_HELP = {
    "source": f"folder of the input tables, or {DOCUMENT_STORE}",
    "output": f"folder for the written tables, or {DOCUMENT_STORE}",
}
_FILE_FORMATS = ("parquet", "orc", "json")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    job = options["job"]
    spark = build_session(f"tallyhouse {job.__name__}", options["master"])
    for location in _LOCATION_HELP:
        if options.get(location) == DOCUMENT_STORE:
            options[location] = store_from_environment(spark)
        elif options.get(location):
            options[location] = FolderStore(
                spark, options[location], options[f"{location}_format"]
            )
    parameters = _get_job_parameters(job)
    with temporary_stages(spark):
        result = job(spark, **{name: options[name] for name in parameters})
        if options["output"] and "output" not in parameters:
            result = options["output"].overwrite(job.__name__, result)
        if options["show"]:
            result.show(options["show"], truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Count and check an election."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[1:])


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = _get_job_parameters(job)
    type_hints = typing.get_type_hints(job)
    for location, help_text in _LOCATION_HELP.items():
        # Always offer --output so results can be saved even if the job writes nothing itself.
        if location in parameters or location == "output":
            subparser.add_argument(
                f"--{location}", required=location in parameters, help=help_text
            )
            subparser.add_argument(
                f"--{location}-format", choices=_FILE_FORMATS, default="parquet"
            )
    for name, parameter in parameters.items():
        if name in _LOCATION_HELP:
            continue
        flag = f"--{name.replace('_', '-')}"
        if type_hints[name] is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            arg_type, *_ = typing.get_args(type_hints[name]) or [type_hints[name]]
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
