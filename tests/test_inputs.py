"""Tests for input schema mismatches and importing documents from database dumps."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.plans.count.states import state_results
from tallyhouse.plans.ingest.dumps import import_store_documents
from tallyhouse.plans.quality.copies import reloaded_votes
from tallyhouse.sources.schemas import SchemaMismatchError
from tallyhouse.sources.store import FolderStore
from tests.support.compare import rows
from tests.support.tables import make_document, vote, write_election


def write_dump(folder, ids):
    folder.mkdir()
    lines = [json.dumps(make_document() | {"_id": document_id}) for document_id in ids]
    (folder / "votes.json").write_text("\n".join(lines))
    return folder


def object_id(n):
    return {"$oid": f"{86_400 + n:08x}{n:016x}"}


def drop_column(folder, column):
    path = write_election(folder, votes=[vote(1)]) / "votes.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    return folder


def test_schema_mismatch_does_not_overwrite_existing_results(spark, tmp_path):
    source = write_election(tmp_path / "in", votes=[vote(1)])
    output = tmp_path / "out"
    published_df = state_results(spark, source, output)
    with pytest.raises(SchemaMismatchError, match="voter.address.state is missing"):
        state_results(spark, drop_column(source, "voter"), output)
    assert published_df.count() == 1


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_votes_without_ids_can_be_counted_but_not_audited(spark, tmp_path, file_format):
    drop_column(write_dump(tmp_path / "in", [object_id(1)]), "vote_id")
    source = FolderStore(spark, tmp_path / "in", file_format)
    assert rows(state_results(spark, source), "votes") == [(1,)]
    with pytest.raises(SparkRuntimeException, match="import_store_documents"):
        reloaded_votes(spark, source)


def test_import_deduplicates_overlapping_dumps_and_preserves_ids(spark, tmp_path):
    output = FolderStore(spark, tmp_path / "out")
    first_dump = write_dump(
        tmp_path / "first", [*map(object_id, (1, 2, 2)), None, {"$oid": "x"}]
    )
    second_dump = write_dump(
        tmp_path / "second", [object_id(2), object_id(10)["$oid"].upper(), None]
    )
    columns = ("object_id", "vote_id", "inserted_at")
    before = rows(import_store_documents(spark, first_dump, output), *columns)
    after = rows(import_store_documents(spark, second_dump, output), *columns)

    assert after[:2] == before
    assert [row[::2] for row in after] == [
        (object_id(n)["$oid"], datetime(1970, 1, 2, 0, 0, n)) for n in (1, 2, 10)
    ]
    assert len({vote_id for _, vote_id, _ in after} - {None}) == 3
    quarantined_df = output.read("unidentified_documents", "reason string")
    assert rows(quarantined_df) == [("_id is not an object id",), ("no _id",)]
    assert reloaded_votes(spark, output).count() == 2
