"""Tests for the document store. All connection URIs and credentials are fake."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tallyhouse.cli import main
from tallyhouse.plans.count.sync import document_store_sync
from tallyhouse.sources.documents import (
    DATABASE_ENV_VAR,
    PASSWORD_FILE_ENV_VAR,
    PASSWORD_ENV_VAR,
    URI_ENV_VAR,
    USER_ENV_VAR,
    store_from_environment,
)
from tallyhouse.sources.inputs import read_input, read_result
from tallyhouse.sources.schemas import DOCUMENT
from tests.support.compare import assert_matches_definition, rows
from tests.support.tables import make_document, write_election


@pytest.fixture
def connector(monkeypatch, tmp_path):
    """Mock the MongoDB connector with a JSON directory per collection and record the URIs used."""
    connection_uris = set()

    def patch_io_class(io_class):
        original_format = io_class.format
        original_options = io_class.options

        def mock_format(self, name):
            return original_format(self, "json" if name == "mongodb" else name)

        def mock_options(self, **options):
            if "collection" not in options:
                return original_options(self, **options)
            connection_uris.add(options["connection.uri"])
            collection_dir = tmp_path / options["database"] / options["collection"]
            collection_dir.mkdir(parents=True, exist_ok=True)
            return original_options(self, path=str(collection_dir))

        monkeypatch.setattr(io_class, "format", mock_format)
        monkeypatch.setattr(io_class, "options", mock_options)

    patch_io_class(DataFrameReader)
    patch_io_class(DataFrameWriter)
    return connection_uris


def test_sync_uses_connection_settings_from_environment(
    spark, messy_election, tmp_path, monkeypatch, connector
):
    (tmp_path / "secret").write_text("p@ss/word\n")
    monkeypatch.setenv(URI_ENV_VAR, "mongodb://db.invalid:27017")
    monkeypatch.setenv(DATABASE_ENV_VAR, "count")
    monkeypatch.setenv(USER_ENV_VAR, "clerk")
    monkeypatch.setenv(PASSWORD_FILE_ENV_VAR, str(tmp_path / "secret"))
    store = store_from_environment(spark)
    store.append(
        "votes", read_input(spark, messy_election, "votes").select(*DOCUMENT.names)
    )

    for _ in range(2):
        row_counts = document_store_sync(spark, messy_election)
    assert_matches_definition(row_counts, "election_run", messy_election)
    assert_matches_definition(
        read_result(store, "map_table"), "map_table", messy_election
    )
    assert connector == {"mongodb://clerk:p%40ss%2Fword@db.invalid:27017"}
    assert "word" not in repr(store)
    assert r"connection\.uri" in spark.conf.get("spark.sql.redaction.options.regex")


def test_standalone_jobs_use_document_store_as_source_and_sink(
    spark, monkeypatch, connector
):
    monkeypatch.setenv(URI_ENV_VAR, "mongodb://db.invalid")
    monkeypatch.setenv(DATABASE_ENV_VAR, "count")
    store_args = ["--source", "store:", "--output", "store:", "--show", "0"]
    main(["united_states_lookups", *store_args[2:]])
    main(["rehearsal_votes", "--per-state", "60", *store_args])
    main(["electoral_tally", *store_args])
    totals_df = read_result(store_from_environment(spark), "election_results_out")
    assert sum(electors for _, electors in rows(totals_df)) == 538
    with pytest.raises(ValueError, match="other than the source"):
        main(["validate_votes", *store_args])


def test_sync_reads_json_export_with_object_ids(spark, tmp_path, monkeypatch):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    lines = [json.dumps({"_id": {"$oid": str(n)}} | make_document()) for n in range(3)]
    (export_dir / "votes.json").write_text("\n".join(lines))
    monkeypatch.setenv(URI_ENV_VAR, str(export_dir))
    document_store_sync(spark, write_election(tmp_path / "lookups"))
    results_df = read_result(store_from_environment(spark), "election_results")
    assert rows(results_df) == [("Alder", "Republican", 3, 3, 100.0)]


@pytest.mark.parametrize(
    ("environment", "missing"),
    [
        ({}, URI_ENV_VAR),
        ({URI_ENV_VAR: "mongodb://db.invalid"}, DATABASE_ENV_VAR),
        (
            {URI_ENV_VAR: "mongodb://db.invalid", USER_ENV_VAR: "clerk"},
            PASSWORD_ENV_VAR,
        ),
    ],
)
def test_error_names_missing_env_var(spark, environment, missing):
    with pytest.raises(ValueError, match=missing):
        store_from_environment(spark, environment)
