"""Tests for the CLI and session helpers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from pathlib import Path
from types import SimpleNamespace

import pytest

import tallyhouse
from tallyhouse.cli import JOBS, main
from tallyhouse.plans.count.election import election_run
from tallyhouse.plans.ingest.extracts import votes_flat
from tallyhouse.session import materialize, new_scratch_path
from tallyhouse.sources.inputs import read_input, read_result
from tallyhouse.sources.schemas import INPUT_TABLES
from tallyhouse.sources.store import FolderStore
from tests.support.compare import assert_matches_definition, rows


def run(command):
    main(command.split())


def test_synthetic_presidential_election_end_to_end(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    results_dir = tmp_path / "results"
    run(f"united_states_lookups --output {data_dir} --show 0")
    run(
        f"rehearsal_votes --source {data_dir} --output {data_dir} --per-state 60 --even-odds --show 0"
    )
    run(f"election_run --source {data_dir} --output {results_dir} --output-format json")
    assert "gender_percentages_by_state|102" in capsys.readouterr().out

    store = FolderStore(spark, results_dir, "json")
    assert (
        sum(
            electors for _, electors in rows(read_result(store, "election_results_out"))
        )
        == 538
    )
    assert rows(read_result(store, "election_results"), "total_votes") == [(60,)] * 51
    assert read_result(store, "map_table").filter("abbrev IS NOT NULL").count() == 51


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_results_match_across_input_formats(
    spark, messy_election, tmp_path, file_format
):
    source = FolderStore(spark, tmp_path, file_format)
    source.overwrite_all(
        {name: read_input(spark, messy_election, name) for name in INPUT_TABLES}
    )
    assert_matches_definition(
        election_run(spark, source), "election_run", messy_election
    )
    assert_matches_definition(votes_flat(spark, source), "votes_flat", messy_election)


def test_command_cleans_up_intermediate_tables(spark, messy_election, capsys):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    run(f"voter_identity_clusters --source {messy_election}")
    assert "cluster_id" in capsys.readouterr().out
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_report_result_is_written_to_output(spark, messy_election, tmp_path):
    run(
        f"audit_sample --source {messy_election} --per-state 2 --output {tmp_path} --show 0"
    )
    saved_df = FolderStore(spark, tmp_path).read("audit_sample", "draw_number int")
    assert set(rows(saved_df)) == {(1,), (2,)}


def test_every_job_has_command_help_and_readme_entry(capsys):
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.walk_packages(tallyhouse.__path__, "tallyhouse.")
        if module.name.startswith(("tallyhouse.plans", "tallyhouse.streaming"))
    ]
    assert set(JOBS) >= {
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            run(f"{job.__name__} --help")
        assert "--output" in capsys.readouterr().out
        assert f"`{job.__name__}`" in readme


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_sc, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "stage")
