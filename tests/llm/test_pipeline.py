from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import BYTE_VOCABULARY
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.failures import losing_shuffles
from tests.support.metrics import recorded_tasks

_STAGES = dict(corpus_pipeline.STAGES)


def write_documents(data_dir, texts):
    doc_ids = pa.array(range(len(texts)), pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def test_applies_every_stage_despite_shuffle_data_loss(spark, tmp_path):
    rng = random.Random(1)
    clean_text, duplicate_text, left, right, pii_prefix = (
        random_text(rng, 400) for _ in range(5)
    )
    shared_passage = random_text(rng, 60)
    texts = [
        clean_text,
        duplicate_text,
        f"{left}1{shared_passage}",
        f"{right}2{shared_passage}",
        f"{pii_prefix} kim@example.org",  # Synthetic email address
        duplicate_text,
        apply_random_edits(rng, duplicate_text, 3),
        "too short",
        "again and " * 100,
        None,
    ]
    data_dir = write_documents(tmp_path, texts)
    with recorded_tasks(spark, tmp_path) as tasks, losing_shuffles(spark):
        pieces = rows(corpus_pipeline.run(spark, data_dir), "doc_id", "piece", "ids")
    assert any(task.lost_input for task in tasks)
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_VOCABULARY)))

    def decode_document(doc_id):
        ids = np.frombuffer(
            b"".join(
                chunk for piece_doc_id, _, chunk in pieces if piece_doc_id == doc_id
            ),
            "<u4",
        )
        return tokenizer.decode(ids[:-1].tolist())

    retained_doc_ids = sorted({doc_id for doc_id, _, _ in pieces})
    expected = [
        clean_text,
        duplicate_text,
        f"{left}1",
        f"{right}2",
        f"{pii_prefix} [EMAIL]",
    ]
    assert [decode_document(doc_id) for doc_id in retained_doc_ids] == expected


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [3, 4, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("suffix_array_dedup", [1, 2, 3, None]),
        ("pii", [1, 2, 3, 4, 4, None]),
    ],
)
def test_stage_preserves_or_drops_edge_case_rows(spark, tmp_path, stage, kept):
    rng = random.Random(2)
    texts = {
        1: None,
        2: "",
        3: random_text(rng, 30_000),
        4: random_text(rng, 80),
        None: random_text(rng, 80),
    }
    docs_df = documents(spark, [*texts.items(), (4, texts[4])])
    docs_df = with_conflicting_columns(
        docs_df.withColumns({"lang": F.lit(None).cast("string"), "n_chars": F.lit(7)})
    )
    result_df = _STAGES[stage](spark, docs_df, str(tmp_path))
    assert result_df.dtypes == docs_df.dtypes
    rows_by_id = {row[0]: row for row in rows(docs_df)}
    assert rows(result_df) == [rows_by_id[doc_id] for doc_id in kept]


def test_n_chars_is_updated_after_redaction(spark, tmp_path):
    docs_df = documents(spark, [(1, "é a@b.c")]).withColumn(
        "n_chars", F.lit(7).cast("long")
    )
    assert rows(_STAGES["pii"](spark, docs_df, str(tmp_path))) == [(1, "é [EMAIL]", 9)]


def test_resumes_interrupted_run_and_recomputes_stale_checkpoints(
    spark, tmp_path, monkeypatch
):
    def drop_first(spark, docs, sf_dir):
        return docs.filter(F.col("doc_id") > docs.agg(F.min("doc_id")).scalar())

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    def run_pipeline(second_stage):
        stages = [
            ("one", drop_first),
            ("two", second_stage),
            ("pack", _STAGES["best_fit_packing"]),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        report = rows(
            corpus_pipeline.prepare_corpus(spark, str(tmp_path), str(tmp_path / "out"))
        )
        return [(count, resumed) for _, _, count, resumed in report]

    write_documents(tmp_path, ["a", "b", "c", "d"])
    with pytest.raises(InterruptedError):
        run_pipeline(interrupt)
    assert run_pipeline(drop_first) == [(3, True), (2, False), (2, False), (1, False)]
    assert run_pipeline(interrupt) == [(3, True), (2, True), (2, True), (1, True)]

    documents(spark, []).write.parquet(
        str(tmp_path / "out" / "two.parquet"), mode="overwrite"
    )
    assert run_pipeline(drop_first) == [(3, True), (2, False), (2, False), (1, False)]
    write_documents(tmp_path, ["a", "b", "c", "d", "e"])
    assert run_pipeline(drop_first) == [(4, False), (3, False), (3, False), (1, False)]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
