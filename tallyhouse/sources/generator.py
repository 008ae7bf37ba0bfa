"""Distributed generation of synthetic vote documents.

Fields are derived by hashing the seed and the vote ID, so the output for a given seed is
deterministic across clusters and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import (
    DEMOCRAT,
    FEMALE,
    MALE,
    REPUBLICAN,
    VALID,
    VOTING_AGE,
)
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    POLLS_CLOSE_HOUR,
    POLLS_OPEN_HOUR,
    timestamp_ntz_literal,
)
from tallyhouse.functions.draws import uniform
from tallyhouse.session import get_shuffle_partitions

_VOTES_PER_CHUNK = 10_000
_VOTES_PER_PLACE = 200
_PLACES_PER_CITY = 5
_MAX_AGE = 90
_MAX_DELAY_SECONDS = 300
_ELECTION_TYPE = "Presidential Election"

# Coprime to 10**9, so the first billion votes get unique nine-digit voter IDs.
_ID_STRIDE = 387_420_489
_ID_RANGE = 10**9

_SYLLABLES = (
    "ba den fi gor hal is jo ker lu man nor os pe quin ra sel tor ul ven wy".split()
)


def generate_votes(
    states: DataFrame, voting_date: str, seed: int = 0, id_offset: int = 0
) -> DataFrame:
    """Generate vote records from one (state, ballots, expected_share) row per state.

    ``expected_share`` is the probability of a Republican vote; all other votes are Democrat. Vote
    IDs are sequential, starting at ``id_offset + 1``.
    """
    last_id = id_offset + F.sum("ballots").over(Window.orderBy("state"))
    id_ranges = states.filter(F.col("ballots") > 0).withColumns(
        {"first_id": last_id - F.col("ballots") + 1, "last_id": last_id}
    )
    # Split each ID range into chunks so that large states are generated by multiple tasks.
    chunk_starts = F.sequence("first_id", "last_id", F.lit(_VOTES_PER_CHUNK))
    chunks = id_ranges.withColumn("start", F.explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(states.sparkSession), "start"
    )
    ids = F.sequence("start", F.least(F.col("start") + _VOTES_PER_CHUNK - 1, "last_id"))
    return _build_documents(
        repartitioned.withColumn("vote_id", F.explode(ids)), voting_date, seed
    )


def _build_documents(votes: DataFrame, voting_date: str, seed: int) -> DataFrame:
    vote_id = F.col("vote_id")
    state = F.col("state")
    day = F.lit(voting_date).cast("date")
    capitalized = F.lit([part.capitalize() for part in _SYLLABLES])
    syllables = F.lit(_SYLLABLES)

    def hash_mod(modulus: Column | int, field: str, *keys: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{seed}:{field}"), *(keys or [vote_id])), modulus
        )

    def make_name(field: str, *keys: Column) -> Column:
        first, *rest = (
            hash_mod(len(_SYLLABLES), f"{field}{n}", *keys).cast("int")
            for n in range(3)
        )
        return F.concat(capitalized[first], *[syllables[index] for index in rest])

    place, seconds = F.col("place"), F.col("second")
    polling_seconds = (POLLS_CLOSE_HOUR - POLLS_OPEN_HOUR) * 3600
    votes = votes.withColumns(
        {
            "place": hash_mod(F.ceil(F.col("ballots") / _VOTES_PER_PLACE), "place"),
            "second": POLLS_OPEN_HOUR * 3600 + hash_mod(polling_seconds, "time"),
        }
    )
    city_id = F.floor(place / _PLACES_PER_CITY)
    city = make_name("city", state, city_id)
    zip_code = _zero_pad(hash_mod(100_000, "zip", state, city_id), 5)

    max_dob, min_dob = (
        F.add_months(day, -12 * years) for years in (VOTING_AGE, _MAX_AGE)
    )
    birth_date = F.date_sub(
        max_dob, hash_mod(F.datediff(max_dob, min_dob), "birth").cast("int")
    )

    hms = F.concat_ws(
        ":", *[_zero_pad(F.floor(seconds / unit) % 60, 2) for unit in (3600, 60, 1)]
    )
    voting_time = _text(
        day, " ", hms, ".", _zero_pad(hash_mod(MICROS_PER_SECOND, "micros"), 6)
    )
    insert_offset = F.make_dt_interval(
        secs=seconds + 1 + hash_mod(_MAX_DELAY_SECONDS, "delay")
    )

    address = _named_struct(
        street=_text(hash_mod(999, "house") + 1, " ", make_name("street"), " Street"),
        city=city,
        state=state,
        zip_code=zip_code,
    )
    voter = _named_struct(
        voter_id=(vote_id % _ID_RANGE * _ID_STRIDE % _ID_RANGE).cast("string"),
        first_name=make_name("first name"),
        last_name=make_name("last name"),
        address=address,
        birth_date=birth_date.cast("string"),
        gender=F.when(hash_mod(2, "gender") == 0, MALE).otherwise(FEMALE),
    )
    is_republican = uniform(f"{seed}:party", vote_id) < F.col("expected_share")
    vote = _named_struct(
        voting_date=day.cast("string"),
        voting_location=_text(
            "Hall ", place + 1, "\n", city, ", ", state, " ", zip_code
        ),
        election=_named_struct(
            type=F.lit(_ELECTION_TYPE), year=F.year(day).cast("string")
        ),
        vote_valid=F.lit(VALID),
        voting_choice=_named_struct(
            party=F.when(is_republican, REPUBLICAN).otherwise(DEMOCRAT)
        ),
    )
    return votes.select(
        vote_id,
        (timestamp_ntz_literal(voting_date) + insert_offset).alias("inserted_at"),
        voting_time.alias("voting_time"),
        voter.alias("voter"),
        vote.alias("vote"),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _text(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(part).cast("string") for part in parts])


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
