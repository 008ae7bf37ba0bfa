"""Model tests based on brute-force references, optimality conditions and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.raking import rake
from tallyhouse.plans.models.classifiers import invalid_vote_model, party_choice_model
from tallyhouse.plans.models.effects import party_choice_effects
from tallyhouse.plans.models.forecasts import win_probabilities
from tallyhouse.plans.models.matching import voter_match_scores
from tallyhouse.plans.models.projection import early_projection
from tallyhouse.plans.models.rejection_rates import smoothed_rejection_rates
from tallyhouse.plans.models.reweighting import raked_party_shares
from tallyhouse.plans.models.segments import location_segments
from tallyhouse.sources.frames import to_struct_type
from tests.support.compare import query, rows
from tests.support.tables import (
    minutes_after_open,
    vote,
    make_votes_for_tally,
    write_election,
)

OPPOSITE_PARTY = {"Republican": "Democrat", "Democrat": "Republican"}


@pytest.fixture(params=["medium_election", "messy_election"])
def election(request):
    return request.getfixturevalue(request.param)


def log_loss(predictions):
    return -fmean(
        math.log(prob if label else 1 - prob) for _, label, prob in predictions
    )


def write_election_with_swapped_parties(source, folder, predicate):
    votes = pq.read_table(source / "votes.parquet").to_pylist()
    for choice in (
        row["vote"]["voting_choice"] for row in votes if row["vote"] and predicate(row)
    ):
        choice["party"] = OPPOSITE_PARTY.get(choice["party"], choice["party"])
    return write_election(folder, votes=votes)


@pytest.mark.parametrize(
    "job",
    [
        early_projection,
        invalid_vote_model,
        location_segments,
        party_choice_effects,
        party_choice_model,
        raked_party_shares,
        smoothed_rejection_rates,
        voter_match_scores,
        win_probabilities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_election, job):
    assert job(spark, empty_election).collect() == []


def test_raking_aggregated_counts_matches_row_level_raking(spark, election):
    sql = "SELECT state, age_band, gender, party, inserted_at < '2025-10-14 09:00' FROM valid"
    votes = query(election, sql)
    early_votes = [row for row in votes if row[4]]
    weights = [1.0] * len(early_votes)
    for margin in [0, 1, 2] * 20:
        target_totals, weighted_totals = (
            Counter(row[margin] for row in votes),
            Counter(),
        )
        for row, weight in zip(early_votes, weights, strict=True):
            weighted_totals[row[margin]] += weight
        weights = [
            weight * target_totals[row[margin]] / weighted_totals[row[margin]]
            for row, weight in zip(early_votes, weights, strict=True)
        ]
    weights_by_party = defaultdict(list)
    for row, weight in zip(early_votes, weights, strict=True):
        weights_by_party[row[3]].append(weight)

    raked = {party: rest for party, *rest in rows(raked_party_shares(spark, election))}
    assert raked == {
        party: [
            len(party_weights),
            pytest.approx(100 * sum(party_weights) / sum(weights), rel=1e-9),
        ]
        for party, party_weights in weights_by_party.items()
    }


def test_raking_treats_null_as_category_and_skips_unsampled_cells(large_scale_spark):
    data = [("a", "x", 1, 5), ("a", None, 3, 3), (None, "x", 2, 6), ("b", "y", 0, 7)]
    schema = "one string, two string, sampled long, population long"
    raked_df = rake(
        to_struct_type(large_scale_spark, data, schema), ["one", "two"], sweeps=1
    )
    weights = rows(raked_df, "one", "two", "weight")
    assert weights == [
        ("a", "x", 2.75),
        ("a", None, 3.0),
        ("b", "y", 0.0),
        (None, "x", 8.25),
    ]


def beta_binomial_log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        num_locations
        * (
            log_beta(rejected + alpha, ballots - rejected + beta)
            - log_beta(alpha, beta)
        )
        for (ballots, rejected), num_locations in counts.items()
    )


def assert_maximises_likelihood(result):
    [(alpha, beta)] = {(row[3], row[4]) for row in result}
    assert 0.001 <= min(alpha, beta) <= max(alpha, beta) <= 10_000
    counts = Counter((row[1], row[2]) for row in result)
    scale_factors = np.geomspace(0.8, 1.25, 9)
    alphas, betas = (
        np.clip(
            [*np.geomspace(0.001, 10_000, 50), *(fitted * scale_factors)], 0.001, 10_000
        )
        for fitted in (alpha, beta)
    )
    grid_max = max(
        beta_binomial_log_likelihood(counts, a, b) for a in alphas for b in betas
    )
    assert beta_binomial_log_likelihood(counts, alpha, beta) >= grid_max - 0.0001 * len(
        result
    )
    for _, ballots, rejected, _, _, rate in result:
        assert rate == pytest.approx((rejected + alpha) / (ballots + alpha + beta))


def test_rejection_rates_use_maximum_likelihood_prior(spark, election):
    result = rows(smoothed_rejection_rates(spark, election))
    assert [row[:3] for row in result] == query(
        election,
        """SELECT voting_location, count(*), count(*) FILTER (vote_valid = 'No') FROM leaves
           WHERE vote_valid IN ('Yes', 'No') AND voting_location IS NOT NULL
           GROUP BY 1 ORDER BY 1""",
    )
    assert_maximises_likelihood(result)


@pytest.mark.parametrize(
    "rejected", [(0, 0, 0), (200, 200), (0, 200, 0, 200), (20, 20, 20), (7,)]
)
def test_rejection_rates_handle_prior_at_parameter_bounds(spark, tmp_path, rejected):
    votes = [
        vote(
            200 * location + n,
            voting_location=str(location),
            vote_valid="No" if n < num_rejected else "Yes",
        )
        for location, num_rejected in enumerate(rejected)
        for n in range(200)
    ]
    assert_maximises_likelihood(
        rows(smoothed_rejection_rates(spark, write_election(tmp_path, votes=votes)))
    )


def assert_minimises_penalised_loss(spark, folder):
    coefficients = {
        term: math.log(odds_ratio)
        for term, odds_ratio in rows(party_choice_effects(spark, folder))
    }
    voters = query(
        folder,
        """SELECT state, age, gender = 'Female', party = 'Republican'
           FROM valid JOIN state_electors USING (state)
           WHERE party IN ('Republican', 'Democrat') AND age BETWEEN 18 AND 90
             AND gender IN ('Male', 'Female')""",
    )
    assert set(coefficients) == {
        "age",
        "female",
        *(f"state={row[0]}" for row in voters),
    }
    gradient = dict(coefficients)
    for state, age, is_female, is_republican in voters:
        features = {"age": (age - 50) / 10, "female": is_female, f"state={state}": 1}
        prob = 1 / (
            1 + math.exp(-sum(coefficients[term] * x for term, x in features.items()))
        )
        for term, x in features.items():
            gradient[term] += (prob - is_republican) * x
    assert max(map(abs, gradient.values())) < 1e-7


def test_effects_minimise_penalised_loss(spark, election):
    assert_minimises_penalised_loss(spark, election)


def test_effects_stay_finite_under_perfect_separation(spark, tmp_path):
    votes = make_votes_for_tally(
        {("Alder", "Republican"): 3000, ("Birch", "Democrat"): 5}
    )
    assert_minimises_penalised_loss(spark, write_election(tmp_path, votes=votes))


@pytest.mark.parametrize("size", ["medium_election", "large_election"])
@pytest.mark.parametrize(
    ("job", "label", "among", "group"),
    [
        (
            party_choice_model,
            "party = 'Republican'",
            "is_valid AND party IN ('Republican', 'Democrat')",
            "state, left(birth_date, 3)",
        ),
        (
            invalid_vote_model,
            "NOT is_valid",
            "vote_valid IN ('Yes', 'No')",
            "left(birth_date, 3)",
        ),
    ],
    ids=["party", "rejection"],
)
def test_classifiers_outperform_smoothed_group_rates(
    spark, request, size, job, label, among, group
):
    folder = request.getfixturevalue(size)
    baseline = query(
        folder,
        f"""SELECT vote_id, ({label})::INTEGER,
                   (count(*) FILTER (vote_id % 5 <> 0 AND {label}) OVER alike + 1)
                   / (count(*) FILTER (vote_id % 5 <> 0) OVER alike + 2)
            FROM ballots WHERE {among} WINDOW alike AS (PARTITION BY {group})
            QUALIFY vote_id % 5 = 0 ORDER BY 1""",
    )
    predictions = rows(job(spark, folder))
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert log_loss(predictions) < log_loss(baseline)


def test_held_out_labels_do_not_leak_into_predictions(spark, messy_election, tmp_path):
    swapped_source = write_election_with_swapped_parties(
        messy_election, tmp_path, lambda row: row["vote_id"] % 5 == 0
    )
    before, after = (
        dict(rows(party_choice_model(spark, folder), "vote_id", "probability"))
        for folder in (messy_election, swapped_source)
    )
    assert all(0 < prob < 1 for prob in before.values())
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize("rates", [(0.1, 0.1), (0.02, 0.4)])
def test_invalid_vote_model_recovers_true_location_rates(spark, tmp_path, rates):
    rng = random.Random(6)
    true_rates = {n: rates[n // 100 % 2] for n in range(20_000)}
    votes = [
        vote(
            n,
            voting_location=str(n // 100),
            vote_valid="No" if rng.random() < rate else "Yes",
        )
        for n, rate in true_rates.items()
    ]
    predictions = rows(invalid_vote_model(spark, write_election(tmp_path, votes=votes)))
    mean_abs_error = fmean(abs(prob - true_rates[n]) for n, _, prob in predictions)
    assert mean_abs_error < 0.01 + 0.1 * (max(rates) - min(rates))


def test_invalid_vote_model_handles_high_cardinality_birth_date_prefixes(
    spark, tmp_path
):
    rng = random.Random(7)
    labels = [rng.random() < (0.1, 0.6)[n // 100 % 2] for n in range(90_000)]
    votes = [
        vote(
            n,
            birth_date=f"{100 + n // 100}0-01-01",
            vote_valid="No" if is_rejected else "Yes",
        )
        for n, is_rejected in enumerate(labels)
    ]
    train_positives = Counter(
        n // 100 for n, is_rejected in enumerate(labels) if is_rejected and n % 5
    )
    predictions = rows(invalid_vote_model(spark, write_election(tmp_path, votes=votes)))
    baseline = [
        (n, label, (train_positives[n // 100] + 1) / 82) for n, label, _ in predictions
    ]
    assert log_loss(predictions) <= 1.005 * log_loss(baseline)


def test_unseen_label_has_nonzero_probability(spark, tmp_path):
    source = write_election(tmp_path, votes=make_votes_for_tally({("Alder", "A"): 50}))
    probabilities = [prob for _, _, prob in rows(invalid_vote_model(spark, source))]
    assert len(probabilities) == 10
    assert all(0.001 < prob < 0.1 for prob in probabilities)


def test_segments_are_a_deterministic_k_means_solution(
    spark, large_scale_spark, medium_election
):
    result = rows(location_segments(spark, medium_election))
    assert result == rows(location_segments(large_scale_spark, medium_election))
    expected = query(
        medium_election,
        """SELECT voting_location, avg(age), count(*) FILTER (gender = 'Female') / count(*),
                  count(*) FILTER (party = 'Republican') / count(*)
           FROM ballots WHERE voting_location IS NOT NULL
           GROUP BY 1 HAVING count(age) >= 10 ORDER BY 1""",
    )
    assert [row[:4] for row in result] == [pytest.approx(row) for row in expected]

    points, segments = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == segments).mean() >= 0.98


@pytest.mark.parametrize(
    "years", [[1980], [1980] * 3 + [1950], [1980] * 60 + [1981, 1982, 1001]]
)
def test_each_distinct_feature_vector_gets_its_own_segment(spark, tmp_path, years):
    votes = [
        vote(
            10 * location + n, voting_location=str(location), birth_date=f"{year}-01-01"
        )
        for location, year in enumerate(years)
        for n in range(10)
    ]
    result_df = location_segments(spark, write_election(tmp_path, votes=votes))
    segments_by_age = rows(result_df.select("average_age", "segment").distinct())
    assert [segment for _, segment in segments_by_age] == list(range(len(set(years))))


@pytest.mark.parametrize(
    "size", ["small_election", "medium_election", "large_election"]
)
def test_projection_outperforms_raw_early_share(spark, request, size):
    folder = request.getfixturevalue(size)
    result = rows(early_projection(spark, folder))
    expected = query(
        folder,
        """SELECT state, count(*) FILTER (early),
                  coalesce(avg(republican) FILTER (early), any_value(w0), 0.5), avg(republican)
           FROM (SELECT state, inserted_at < '2025-10-14 09:00' AS early,
                        (party = 'Republican')::INTEGER AS republican
                 FROM valid WHERE party IN ('Republican', 'Democrat'))
           JOIN state_electors USING (state) LEFT JOIN state_weights USING (state)
           GROUP BY 1 ORDER BY 1""",
    )
    assert [(*row[:3], row[4]) for row in result] == [
        pytest.approx(row) for row in expected
    ]
    assert all(0 <= row[3] <= 1 for row in result)
    projected_error, raw_error = (
        fmean(abs(row[n] - row[4]) for row in result) for n in (3, 2)
    )
    assert projected_error < raw_error


def test_projection_extrapolates_sustained_location_bias_but_not_bursts(
    spark, tmp_path
):
    def get_projected_share(scenario, duration_minutes):
        def make_vote(n, minutes, **fields):
            return vote(
                n,
                voting_time=f"{minutes_after_open(minutes):%Y-%m-%d %H:%M:%S.%f}",
                **fields,
            )

        balanced_votes = [
            make_vote(n, n * 0.4, party=list(OPPOSITE_PARTY)[n % 2]) for n in range(400)
        ]
        overrides = {} if scenario == "burst" else {"voting_location": "Barn"}
        single_party_votes = [
            make_vote(400 + n, 5 + n * duration_minutes / 60, **overrides)
            for n in range(60)
        ]
        weights = [{"state": "Alder", "w0": 0.55, "w1": 0.45}]
        source = write_election(
            tmp_path / scenario,
            votes=balanced_votes + single_party_votes,
            state_weights=weights,
        )
        return early_projection(spark, source).first()["projected_share"]

    assert get_projected_share("burst", duration_minutes=10) == pytest.approx(
        0.52, abs=0.01
    )
    assert get_projected_share("habit", duration_minutes=170) == pytest.approx(
        260 / 460, abs=0.01
    )


def test_votes_after_cutoff_do_not_leak_into_projection(
    spark, messy_election, tmp_path
):
    swapped_source = write_election_with_swapped_parties(
        messy_election,
        tmp_path,
        lambda row: row["inserted_at"] >= minutes_after_open(180),
    )
    before, after = (
        dict(rows(early_projection(spark, folder), "state", "projected_share"))
        for folder in (messy_election, swapped_source)
    )
    assert after == pytest.approx(before, rel=1e-12)


def test_final_win_probabilities_match_official_result(spark, election):
    forecasts_by_hour = defaultdict(dict)
    for as_of, party, _, electors, prob in rows(
        win_probabilities(spark, election, 200)
    ):
        forecasts_by_hour[as_of][party] = (electors, prob)
    [(num_hours, total_electors)] = query(
        election,
        """SELECT count(DISTINCT date_trunc('hour', inserted_at)),
                  (SELECT sum(electors) FROM state_electors) FROM leaves""",
    )
    assert len(forecasts_by_hour) == num_hours
    assert all(
        sum(prob for _, prob in forecast.values()) <= 1 + 1e-9
        for forecast in forecasts_by_hour.values()
    )
    assert forecasts_by_hour[max(forecasts_by_hour)] == {
        party: (electors, float(2 * electors > total_electors))
        for party, electors in query(election, "SELECT * FROM standings")
    }


def test_early_lead_is_uncertain_while_most_ballots_are_uncounted(spark, tmp_path):
    hourly_counts = {0: (3, 2), 1: (1100, 900), 2: (25, 25)}
    ballots = [
        (hour, party)
        for hour, counts in hourly_counts.items()
        for party, votes in zip(OPPOSITE_PARTY, counts, strict=True)
        for _ in range(votes)
    ]
    votes = [
        vote(n, minutes_after_open(60 * h), state="Cedar", party=p)
        for n, (h, p) in enumerate(ballots)
    ]
    electors = [{"state": "Cedar", "electors": 5}]
    source = write_election(tmp_path, votes=votes, state_electors=electors)
    result_df = win_probabilities(spark, source).filter("party = 'Republican'")
    assert rows(result_df, "ballots_out", "win_probability") == [
        (0, 1.0),
        (50, 1.0),
        (2050, pytest.approx(0.55, abs=0.1)),
    ]


def test_match_scores_distinguish_duplicate_voters_from_id_collisions(spark, tmp_path):
    rng = random.Random(5)

    def make_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    def make_birth_date():
        return f"{rng.randint(1940, 2000)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}"

    def make_voter():
        return {
            "voter_id": str(rng.randrange(10**9)),
            "first_name": make_word(),
            "last_name": make_word(),
            "birth_date": make_birth_date(),
            "street": make_word(),
            "city": rng.choice("abcdefghij"),
        }

    voters = [make_voter() for _ in range(2000)]
    duplicates, id_collisions = {}, {}
    for n, original in enumerate(voters[:200]):
        other = make_voter()
        noise = [
            {},
            {
                "first_name": original["first_name"][1:],
                "voter_id": None,
                "street": other["street"],
            },
            {
                "last_name": f" {original['last_name'].upper()}",
                "voter_id": other["voter_id"],
            },
            {"birth_date": "unknown", "voter_id": other["voter_id"]},
        ]
        duplicates[n, 10_000 + n] = original | noise[n % len(noise)]
    for n in range(200, 220):
        id_collisions[n, 10_000 + n] = make_voter() | {
            "voter_id": voters[n]["voter_id"]
        }
    votes = [vote(n, **fields) for n, fields in enumerate(voters)]
    votes += [
        vote(vote_id, **fields)
        for (_, vote_id), fields in (duplicates | id_collisions).items()
    ]

    result_df = voter_match_scores(spark, write_election(tmp_path, votes=votes))
    scores = {
        (a, b): p
        for a, b, p in rows(result_df, "vote_id_a", "vote_id_b", "match_probability")
    }
    assert set(scores) == set(duplicates) | set(id_collisions)
    assert min(scores[pair] for pair in duplicates) > 0.95
    assert max(scores[pair] for pair in id_collisions) < 0.2


def test_duplicates_do_not_inflate_pair_count_on_either_execution_path(
    spark, large_scale_spark, messy_election
):
    columns = ("vote_id_a", "vote_id_b", "match_probability")
    scored_pairs = rows(voter_match_scores(spark, messy_election), *columns)
    assert scored_pairs == rows(
        voter_match_scores(large_scale_spark, messy_election), *columns
    )
    assert 0 < len(scored_pairs) < 3 * 900
    assert all(a < b and 0 <= prob <= 1 for a, b, prob in scored_pairs)


@pytest.mark.parametrize(
    "second_ballot", [{}, {"first_name": "Adah", "street": "9 Elm Row"}]
)
def test_finds_true_match_when_first_record_in_block_is_unrelated(
    spark, tmp_path, second_ballot
):
    unrelated_voter = {
        "first_name": "Bo",
        "last_name": "Øst",
        "birth_date": "1955-01-02",
        "city": "Ashby",
    }
    voters = [unrelated_voter, {}, second_ballot]
    votes = [vote(n, voter_id="7", **fields) for n, fields in enumerate(voters)]
    result_df = voter_match_scores(spark, write_election(tmp_path, votes=votes))
    scores = {
        (a, b): p
        for a, b, p in rows(result_df, "vote_id_a", "vote_id_b", "match_probability")
    }
    assert scores.pop((1, 2)) > 0.5
    assert max(scores.values()) < 0.05


def test_oversized_block_is_split_without_losing_candidate_pairs(spark, tmp_path):
    def make_shared_id_vote(n, surname):
        names = {"first_name": f"{n}" * 4, "last_name": f"{surname}" * 4}
        return vote(
            n, voter_id="0", birth_date=f"{1500 + n}-01-01", street=None, **names
        )

    votes = [
        *(make_shared_id_vote(n, n) for n in range(300)),
        make_shared_id_vote(300, 150),
        make_shared_id_vote(301, 299),
    ]
    result_df = voter_match_scores(spark, write_election(tmp_path, votes=votes))
    first_record_pairs = [(0, n) for n in range(1, 302)]
    assert rows(result_df, "vote_id_a", "vote_id_b") == [
        *first_record_pairs,
        (150, 300),
        (299, 301),
    ]
