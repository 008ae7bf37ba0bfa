"""Column expressions for validity, voter ID and age on flattened ballots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date_strict

# Categorical values used in the vote documents.
VALID, REJECTED = "Yes", "No"
REPUBLICAN, DEMOCRAT = "Republican", "Democrat"
MALE, FEMALE = "Male", "Female"

DAYS_PER_YEAR = 365
VOTING_AGE = 18

# (label, exclusive upper bound) for each age band.
_AGE_BANDS = (("under 18", VOTING_AGE), ("18-29", 30), ("30-44", 45), ("45-64", 65))


def is_valid() -> Column:
    """Check whether the ballot is valid. A null flag yields null, which filters treat as false."""
    return F.col("vote_valid") == VALID


def has_known_validity() -> Column:
    """Check whether the ballot is explicitly marked as valid or rejected."""
    return F.col("vote_valid").isin(VALID, REJECTED)


def is_two_party_vote() -> Column:
    """Check whether the ballot is a valid vote for one of the two major parties."""
    return is_valid() & F.col("party").isin(REPUBLICAN, DEMOCRAT)


def has_well_formed_id() -> Column:
    """Check whether the voter ID is one to nine ASCII digits, rather than a placeholder."""
    return F.col("voter_id").rlike(r"\A[0-9]{1,9}\z")


def encode_voter_id() -> Column:
    """Encode the voter ID as a long to reduce shuffle cost; null for malformed IDs.

    Prefixing a 1 preserves leading zeros, so ``007`` and ``7`` stay distinct.
    """
    return F.when(
        has_well_formed_id(), F.concat(F.lit("1"), "voter_id").try_cast("long")
    )


def decode_voter_id(column: str) -> Column:
    """Recover the original voter ID from a column produced by ``encode_voter_id``."""
    return F.substr(F.col(column).cast("string"), F.lit(2))


def age_in_days() -> Column:
    """Return the days from birth date to voting date; null if either fails to parse."""
    return F.datediff(parse_date_strict("voting_date"), parse_date_strict("birth_date"))


def age() -> Column:
    """Return the voter's age in 365-day years, truncated toward zero."""
    return (age_in_days() / DAYS_PER_YEAR).cast("int")


def age_band(column: str = "age") -> Column:
    """Bucket an age column into reporting bands, mapping null to ``unknown``."""
    age_years = F.col(column)
    band = F.when(age_years.isNull(), "unknown")
    for label, upper_bound in _AGE_BANDS:
        band = band.when(age_years < upper_bound, label)
    return band.otherwise("65+")
