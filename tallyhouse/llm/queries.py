"""Queries that run each corpus operator on a full source table with its standard settings.

Where a query has accompanying SQL, it is the DuckDB reference that tests compare the result against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table, repartition_if_small, text_or_empty
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_id import fit_prototypes, predict_languages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import default_span_model, find_personal_data
from tallyhouse.llm.quality import assess_quality, fit_log_ratios
from tallyhouse.llm.sentence_pieces import encode_pieces
from tallyhouse.llm.span_candidates import CERTAIN_PATTERNS
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tallyhouse.sources.store import Location, open_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_trusted_ids(spark: SparkSession, source: Location) -> DataFrame:
    """Return the IDs of documents labelled high quality, or no rows if the source has no labels."""
    labels_df = open_folder(spark, source).read_or_empty(
        "labels", "doc_id long, quality long"
    )
    return labels_df.filter("quality = 1").select("doc_id")


def near_duplicate_documents(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_components(_read_documents(spark, source), words=3, threshold=0.9)


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b
        ON a.shingle = b.shingle AND 10 * least(a.size, b.size) >= 9 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id
FROM documents
"""


def near_duplicate_embeddings(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster vectors that share a label using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, source, "embeddings"), threshold=0.98
    )


def document_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Compute quality metrics and pass/fail flags, using trusted documents as the reference."""
    docs = _read_documents(spark, source).select("doc_id", "text")
    return assess_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, source))
    ).drop("text")


def document_token_counts(
    spark: SparkSession, source: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = _read_documents(spark, source).select("doc_id", "text")
    counts_df = count_tokens(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    ).drop("text")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(
    spark: SparkSession, source: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    vocabulary_path = resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    pieces_df = pack_documents(
        _read_documents(spark, source), vocabulary_path, END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, source: Location) -> DataFrame:
    """Return the common licenses each document mentions and their most restrictive category."""
    return scan_licenses(_read_documents(spark, source))


def sentence_piece_ids(
    spark: SparkSession, source: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(
        _read_documents(spark, source).select("doc_id", "text"), model_path, verify=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "round_trip")


def repeated_substrings(spark: SparkSession, source: Location) -> DataFrame:
    """Remove repeated 200-byte substrings; return removal counts and a checksum per document."""
    deduplicated_df = remove_repeats(
        _read_documents(spark, source).select("doc_id", "text"), width=200
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = _read_documents(spark, source).select("doc_id", held_out, "text", "lang")
    prototypes = fit_prototypes(docs.filter("NOT held_out"))
    return predict_languages(docs.drop("lang"), prototypes).drop("text")


def personal_data_spans(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the strict format matches."""

    def serialize_spans(spans_col: str) -> Column:
        fields = ("kind", "start", "end")
        serialized = F.transform(
            spans_col, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(serialized, ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter("certain", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, source).select("doc_id", "text")
    spans_df = find_personal_data(docs, default_span_model(spark))
    return spans_df.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_PATTERNS),
        F.sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def _read_documents(spark: SparkSession, source: Location) -> DataFrame:
    return repartition_if_small(read_table(spark, source, "documents"))
