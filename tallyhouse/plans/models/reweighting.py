"""Reweighting of early returns to match the demographics of the full electorate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import age, age_band, is_valid
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.shares import percentage
from tallyhouse.operators.raking import rake
from tallyhouse.plans.models.projection import MORNING_CUTOFF
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_MARGINS = ("state", "age_band", "gender")


@drops_spent_stages
def raked_party_shares(
    spark: SparkSession,
    source: Location,
    cutoff: str = MORNING_CUTOFF,
    sweeps: int = 20,
) -> DataFrame:
    """Rake the votes stored before a cutoff to the overall state, age band and gender marginals.

    The difference between a party's unweighted and weighted share is the effect of the early
    voters' demographics. Votes in the same cell share a weight, so raking runs on cell counts.
    """
    votes = read_ballots(spark, source).filter(is_valid()).withColumn("age", age())
    cell_counts = (
        votes.withColumn("age_band", age_band())
        .groupBy(*_MARGINS, "party")
        .agg(
            F.count_if(F.col("inserted_at") < timestamp_ntz_literal(cutoff)).alias(
                "sampled"
            ),
            F.count("*").alias("population"),
        )
    )
    party_totals = materialize(
        rake(materialize(cell_counts), _MARGINS, sweeps)
        .filter("sampled > 0")
        .groupBy("party")
        .agg(F.sum("sampled").alias("early_votes"), F.sum("weight").alias("weight"))
    )
    share = percentage("weight", party_totals.agg(F.sum("weight")).scalar())
    return party_totals.select(
        "party", "early_votes", share.alias("weighted_percentage")
    )
