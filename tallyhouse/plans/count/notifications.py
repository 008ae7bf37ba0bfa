"""Result notifications for subscribed media outlets, parties and citizens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.shares import party_rank_key
from tallyhouse.functions.text import party_label, format_plain_decimal
from tallyhouse.operators.electors import winner_takes_all
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.plans.count.states import state_results
from tallyhouse.session import drops_spent_stages, materialize, run_concurrently
from tallyhouse.sources.inputs import read_electors, read_input, read_result
from tallyhouse.sources.store import Location, Store, open_store

NOTIFICATION_OUTBOX = "notification_outbox"
UNREACHED_RECIPIENTS = "unreached_recipients"

_SUBSCRIPTION_KEY = ["phone", "state"]


@drops_spent_stages
def result_notifications(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Queue one result message per valid phone number and subscribed state.

    A subscription with a null state gets the national result. Messages are appended to
    ``notification_outbox`` unless the body matches the latest one queued for that subscription.
    ``unreached_recipients`` lists the recipients with no message and why. Nothing is sent.
    """
    store = open_store(spark, output)
    recipients = read_input(spark, source, "recipients")
    electors = read_electors(spark, source)
    state_results(spark, source, store)
    return notify_recipients(recipients, electors, store)


def notify_recipients(
    recipients: DataFrame, electors: DataFrame, store: Store
) -> DataFrame:
    """Return messages for the stored ``election_results``, queuing the new or changed ones."""
    outcomes = materialize(
        _build_outcomes(read_result(store, "election_results"), electors)
    )
    subscriptions = (
        recipients.withColumn("phone", _normalize_phone())
        .filter(F.col("phone").isNotNull())
        .groupBy(*_SUBSCRIPTION_KEY)
        .agg(F.min("recipient_id").alias("recipient_id"))
    )
    messages = materialize(
        lookup_join(subscriptions, outcomes, ["state"], spread_by="phone")
    )
    unreached = _find_unreached_recipients(recipients, messages, outcomes)
    run_concurrently(
        store.spark,
        [
            lambda: store.append(
                NOTIFICATION_OUTBOX, _exclude_queued_messages(messages, store)
            ),
            lambda: store.overwrite(UNREACHED_RECIPIENTS, unreached),
        ],
    )
    return messages


def _normalize_phone() -> Column:
    normalized = F.translate("phone", " -()", "")
    return F.when(normalized.rlike(r"\A\+[0-9]{8,15}\z"), normalized)


def _build_outcomes(results: DataFrame, electors: DataFrame) -> DataFrame:
    """Build the message content: one row per state, plus a national row with a null state."""
    winner = party_label("party")
    state_body = F.format_string(
        "%s wins %s with %s%% of the valid votes and takes %s electors.",
        winner,
        "state",
        format_plain_decimal(F.col("percentage")),
        F.coalesce(F.col("electors").cast("string"), F.lit("no")),
    )
    states = results.join(electors, "state", "left").select(
        "state", "party", "percentage", "electors", state_body.alias("body")
    )
    national_body = F.format_string(
        "%s leads the nation with %d electors.", winner, "electors"
    )
    leader = (
        winner_takes_all(results, electors).orderBy(party_rank_key("electors")).limit(1)
    )
    national = leader.select("party", "electors", national_body.alias("body"))
    return states.unionByName(national, allowMissingColumns=True)


def _exclude_queued_messages(messages: DataFrame, store: Store) -> DataFrame:
    queued = store.read_or_empty(
        NOTIFICATION_OUTBOX, "phone string, state string, body string, edition int"
    )
    latest = queued.groupBy(*_SUBSCRIPTION_KEY).agg(
        F.max(F.struct("edition", "body")).alias("latest")
    )
    joined = join_null_safe(messages, latest, _SUBSCRIPTION_KEY, "left")
    return joined.filter(~F.col("body").eqNullSafe(F.col("latest.body"))).select(
        *messages.columns,
        (F.coalesce("latest.edition", F.lit(0)) + 1).alias("edition"),
        F.current_timestamp().alias("created_at"),
    )


def _find_unreached_recipients(
    recipients: DataFrame, messages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    unmatched = recipients.join(messages, "recipient_id", "left_anti")
    message_bodies = outcomes.select("state", "body")
    reason = (
        F.when(_normalize_phone().isNull(), "no usable phone number")
        .when(F.col("body").isNull(), "no result to report")
        .otherwise("same phone and state as another recipient")
    )
    joined = lookup_join(
        unmatched, message_bodies, ["state"], "left", spread_by="recipient_id"
    )
    return joined.select(*recipients.columns, reason.alias("reason"))
