"""Published age and gender statistics. These cover all voters, so invalid votes are included."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import age
from tallyhouse.functions.shares import percentage
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location, Store, open_store

# The national mean is published twice, under the table and column names consumers depend on.
_NATIONAL_AGE_COLUMNS = {
    "national_avg_age": "national_average_age",
    "avg_age_all_voters": "average_age_all_voters",
}
AGE_TABLES = ("avg_age_by_state_and_party", *_NATIONAL_AGE_COLUMNS)
GENDER_TABLES = ("gender_percentages_by_state", "gender_percentages_total")


def voter_age(spark: SparkSession, source: Location) -> DataFrame:
    """Return the voter's age on the voting date per ballot, or null if a date is unparseable."""
    return read_ballots(spark, source).select("vote_id", age().alias("age"))


@drops_spent_stages
def age_statistics(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Publish the average voter age by state and party, and nationally.

    All three tables are built from a single scan. Returns their union with a ``table_name`` column.
    """
    grouped = (
        read_ballots(spark, source).withColumn("age", age()).groupBy("state", "party")
    )
    tables = publish_ages(
        materialize(grouped.agg(*age_sums())), open_store(spark, output)
    )
    rename_map = dict.fromkeys(_NATIONAL_AGE_COLUMNS.values(), "average_age")
    return _union_tables(
        {name: table.withColumnsRenamed(rename_map) for name, table in tables.items()}
    )


@drops_spent_stages
def gender_statistics(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Publish voter counts and shares per gender, by state and nationally.

    Null genders are excluded from the denominator but keep a row with a count of 0.
    Returns the union of both tables with a ``table_name`` column.
    """
    grouped = read_ballots(spark, source).groupBy("state", "gender")
    counts = materialize(grouped.agg(F.count("*").alias("ballots")))
    return _union_tables(publish_genders(counts, open_store(spark, output)))


def age_sums() -> list[Column]:
    """Return sum and count aggregates of ``age``, which roll up to an exact mean across groups."""
    return [F.sum("age").alias("age_sum"), F.count("age").alias("ages")]


def publish_ages(summary: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Overwrite the age tables from a summary with state, party and the ``age_sums`` columns."""
    mean = F.try_divide(F.sum("age_sum"), F.sum("ages"))
    by_state = summary.groupBy("state", "party").agg(mean.alias("average_age"))
    national = [
        summary.agg(mean.alias(column)) for column in _NATIONAL_AGE_COLUMNS.values()
    ]
    return store.overwrite_all(
        dict(zip(AGE_TABLES, [by_state, *national], strict=True))
    )


def publish_genders(summary: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Overwrite the gender tables from a summary with state, gender and ``ballots`` columns."""
    non_null_count = F.sum(
        F.when(F.col("gender").isNotNull(), F.col("ballots")).otherwise(0)
    )
    by_state = (
        summary.filter(F.col("state").isNotNull())
        .groupBy("state", "gender")
        .agg(non_null_count.alias("count"))
        .withColumn("total", F.sum("count").over(Window.partitionBy("state")))
    )
    national = (
        summary.groupBy("gender")
        .agg(non_null_count.alias("count"))
        .withColumn("total", summary.agg(non_null_count).scalar())
    )
    share = percentage("count", "total")
    tables = [table.withColumn("percentage", share) for table in (by_state, national)]
    return store.overwrite_all(dict(zip(GENDER_TABLES, tables, strict=True)))


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged = [
        table.select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
