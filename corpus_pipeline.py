"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory.
All stages except the last preserve the ``documents`` schema.

Run ``corpus_pipeline.py --source FOLDER --output FOLDER`` to write each stage's table to the
output directory. Rerun the same command to resume an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    with_columns_evaluated_once,
    read_table,
    restore_original_columns,
    pack_original_columns,
    repartition_if_small,
)
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.personal_data import default_span_model, find_personal_data
from tallyhouse.llm.quality import assess_quality, fit_log_ratios
from tallyhouse.llm.queries import (
    BYTE_VOCABULARY,
    CONTEXT_TOKENS,
    END_OF_DOCUMENT,
    read_trusted_ids,
)
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tallyhouse.session import (
    build_session,
    drops_spent_stages,
    materialize,
    temporary_stages,
)
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.store import FolderStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or unlike the trusted set."""
    docs = repartition_if_small(docs)
    assessed = assess_quality(
        pack_original_columns(docs),
        fit_log_ratios(docs, read_trusted_ids(spark, sf_dir)),
    )
    return restore_original_columns(assessed.filter("kept"), {})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group, plus all rows with no words or no ID."""
    return drop_near_duplicates(repartition_if_small(docs), words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 200-byte substrings and drop documents that become empty as a result."""
    deduplicated = remove_repeats(
        _select_operator_input(repartition_if_small(docs)), width=200
    )
    rewritten = with_columns_evaluated_once(
        deduplicated.select("original", "removed", "kept_text"), text=F.col("kept_text")
    )
    return _restore_with_updated_text(
        rewritten.filter("size(removed) = 0 OR text != ''"), "text"
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any rows."""
    detections = find_personal_data(
        _select_operator_input(repartition_if_small(docs)), default_span_model(spark)
    )
    return _restore_with_updated_text(detections, "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token IDs and positions in the packed sequences."""
    vocabulary_path = resolve_vocabulary_path(BYTE_VOCABULARY)
    return pack_documents(
        repartition_if_small(docs), vocabulary_path, END_OF_DOCUMENT, CONTEXT_TOKENS
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


@drops_spent_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _materialize_stage(stage, spark, docs, sf_dir)
    return docs


def prepare_corpus(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one table per stage to ``output``, followed by the assembled ``sequences``.

    A stage is skipped if its table is complete and that table, the source tables and the upstream
    tables are unchanged. Use a new output directory after changing the code or the tokenizer.
    Returns (step, table, rows, resumed), with the output row count of each stage.
    """
    source_store = FolderStore(spark, source)
    output_store = FolderStore(spark, output)
    checkpoints = output_store.private("corpus_pipeline")
    versions = [
        source_store.version(table)
        for table in ("documents", "labels")
        if source_store.exists(table)
    ]
    docs = read_table(spark, source, "documents")
    report = []
    for step, (table, stage) in enumerate(
        [*STAGES, ("sequences", _assemble_sequences_stage)], 1
    ):
        is_up_to_date = output_store.is_complete(table) and (
            checkpoints.read_note(table)
            == "\n".join([*versions, output_store.version(table)])
        )
        if not is_up_to_date:
            with temporary_stages(spark):
                output_store.overwrite(table, stage(spark, docs, source))
        versions.append(output_store.version(table))
        checkpoints.write_note(table, "\n".join(versions))
        docs = read_table(spark, output_store, table)
        report.append((step, table, docs.count(), is_up_to_date))
    return to_struct_type(
        spark, report, "step int, table string, rows long, resumed boolean"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder of documents and, if any, labels"
    )
    parser.add_argument("--output", required=True, help="folder for the written tables")
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    options = parser.parse_args(argv)
    spark = build_session("corpus pipeline", options.master)
    prepare_corpus(spark, options.source, options.output).show(truncate=False)


def _assemble_sequences_stage(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pieces)


@drops_spent_stages
def _materialize_stage(
    stage: Stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))


def _select_operator_input(docs: DataFrame) -> DataFrame:
    """Select ``text`` and ``doc_id``, nesting the input columns so they cannot be overwritten."""
    return pack_original_columns(docs).withColumn("doc_id", F.col("original.doc_id"))


def _restore_with_updated_text(df: DataFrame, text_column: str) -> DataFrame:
    """Restore the original columns, updating changed text and its ``n_chars``; nulls stay null."""
    text_changed = F.col(text_column) != F.col("original.text")
    updates = {"text": F.col(text_column), "n_chars": F.length(text_column)}
    columns = []
    for name in df.schema["original"].dataType.names:
        value = F.col("original")[name]
        if name in updates:
            value = F.when(text_changed, updates[name]).otherwise(value)
        columns.append(value.alias(name))
    return df.select(*columns)


if __name__ == "__main__":
    main()
