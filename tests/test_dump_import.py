"""Tests for dump import correctness, scan count and shuffle volume."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.plans.ingest.dumps import import_store_documents
from tallyhouse.sources.store import FolderStore
from tests.support.compare import rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import make_document


def write_dump(folder, ids):
    """Write a JSON Lines dump of synthetic documents with long, hard-to-compress street values."""
    folder.mkdir()
    documents = (
        make_document(voter_id=str(n), street=random.Random(n).randbytes(150).hex())
        | {"_id": f"{n:024x}"}
        for n in ids
    )
    (folder / "votes.json").write_text("\n".join(map(json.dumps, documents)))
    return folder


def append_to_dump(folder, documents):
    with (folder / "votes.json").open("a") as dump_file:
        dump_file.writelines(f"\n{json.dumps(document)}" for document in documents)
    return folder


def test_initial_import_and_reimport_avoid_full_shuffle(large_scale_spark, tmp_path):
    source = write_dump(tmp_path / "in", [*range(3000), 7, 7])
    dump_bytes = (source / "votes.json").stat().st_size
    for _ in range(2):
        with recorded_tasks(large_scale_spark, tmp_path) as tasks:
            imported_df = import_store_documents(
                large_scale_spark, source, tmp_path / "out"
            )
        assert imported_df.count() == 3000
        assert sum(task.bytes_shuffled for task in tasks) < 0.1 * dump_bytes


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_import_deduplicates_dumps_with_low_and_high_overlap(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    rows_before = []
    for max_id in (10, 60, 63):
        source = write_dump(
            tmp_path / f"in-{max_id}", [*range(max_id + 1), 3, max_id, max_id]
        )
        imported_df = import_store_documents(spark, source, tmp_path / "out")
        rows_after = rows(imported_df, "object_id", "voter.voter_id", "vote_id")
        assert [row[:2] for row in rows_after] == [
            (f"{n:024x}", str(n)) for n in range(max_id + 1)
        ]
        assert len({row[2] for row in rows_after} - {None}) == len(rows_after)
        assert rows_after[: len(rows_before)] == rows_before
        rows_before = rows_after


def test_compressed_import_matches_uncompressed_import(spark, tmp_path):
    plain_source = write_dump(tmp_path / "plain", range(20))
    gzip_source = FolderStore(spark, tmp_path / "packed", "json", compression="gzip")
    written_df = gzip_source.overwrite(
        "votes", spark.read.json(str(plain_source / "votes.json"))
    )
    assert {file.rpartition(".")[2] for file in written_df.inputFiles()} == {"gz"}
    plain_rows, gzip_rows = (
        rows(import_store_documents(spark, source), "object_id", "voter.address.street")
        for source in (plain_source, gzip_source)
    )
    assert len(plain_rows) == 20
    assert gzip_rows == plain_rows


@pytest.mark.parametrize("without_id", [0, 3])
def test_dump_is_scanned_twice_on_initial_import_and_once_on_reimport(
    spark, tmp_path, without_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = append_to_dump(
        write_dump(tmp_path / "in", range(1000)), [make_document()] * without_id
    )
    for expected_scans, num_stored in ((2, 0), (1, 1000)):
        with recorded_tasks(spark, tmp_path) as tasks:
            imported_df = import_store_documents(session, source, tmp_path / "out")
        assert imported_df.count() == 1000
        assert (
            sum(task.rows_read for task in tasks)
            < (expected_scans + 0.5) * 1000 + num_stored
        )


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_documents_without_valid_id_are_quarantined_at_max_count_per_dump(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    output = FolderStore(spark, tmp_path / "out")
    schema = "given_id string, voter struct<voter_id string>, reason string"
    invalid_docs = [
        {},
        {"voter": {}},
        {"_id": None, "voter": {"voter_id": ""}},
        {"_id": ""},
        {"_id": 7},
    ]
    for num_copies, expected_count in ((2, 2), (1, 2), (3, 3)):
        source = append_to_dump(
            write_dump(tmp_path / f"in-{num_copies}", [1]), invalid_docs * num_copies
        )
        assert rows(
            import_store_documents(spark, source, output), "voter.voter_id"
        ) == [("1",)]
        actual_counts = Counter(
            map(tuple, output.read("unidentified_documents", schema).collect())
        )
        assert actual_counts == {
            (None, None, "no _id"): expected_count,
            (None, (None,), "no _id"): expected_count,
            (None, ("",), "no _id"): expected_count,
            ("", None, "_id is not an object id"): expected_count,
            ("7", None, "_id is not an object id"): expected_count,
        }


def test_ids_differing_by_one_bit_do_not_collide(spark, tmp_path):
    base_ids = [0, *(1 << bit for bit in range(96))]
    all_ids = [*base_ids, *(2**96 - 1 - n for n in base_ids)]
    for ids in (base_ids, all_ids):
        source = write_dump(tmp_path / f"in-{len(ids)}", ids)
        imported_df = import_store_documents(spark, source, tmp_path / "out")
        assert rows(imported_df, "object_id") == [(f"{n:024x}",) for n in sorted(ids)]


def test_empty_dump_creates_both_output_tables(spark, tmp_path):
    output = FolderStore(spark, tmp_path / "out")
    assert import_store_documents(
        spark, write_dump(tmp_path / "in", []), output
    ).isEmpty()
    expected_columns = ["voting_time", "voter", "vote", "given_id", "reason", "part"]
    assert output.stored_schema("unidentified_documents").names == expected_columns


def test_malformed_document_fails_import_even_if_id_exists(spark, tmp_path):
    source = write_dump(tmp_path / "in", [1])
    import_store_documents(spark, source, tmp_path / "out")
    # The malformed document is synthetic test data.
    append_to_dump(source, [{"_id": f"{1:024x}", "voter": "not an object"}])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        import_store_documents(spark, source, tmp_path / "out")
