from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, document_token_counts
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import (
    split_at_token_boundaries,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_token_boundary_texts,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


def make_reference_counter(vocabulary_name):
    path = str(resolve_vocabulary_path(vocabulary_name))
    if vocabulary_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json", PIECE_MODEL])
@pytest.mark.parametrize("batch_bytes", [1, 1 << 20])
def test_counts_match_reference_tokenizer_regardless_of_batch_size(
    spark, name, batch_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_token_boundary_texts(300),
        random_text(random.Random(1), 30_000),
    ]
    docs = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs_df = with_conflicting_columns(documents(spark, docs)).coalesce(2)
    counts_df = count_tokens(docs_df, resolve_vocabulary_path(name), batch_bytes)
    reference_counter = make_reference_counter(name)
    expected = Counter(
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in docs
    )
    assert Counter(rows(counts_df, "doc_id", "n_bytes", "n_tokens")) == expected


def test_splits_after_words_but_not_within_whitespace_or_punctuation():
    fragments, offsets = split_at_token_boundaries(
        pa.array([" one,  two... 3.5\xa0 x ", "", "end."]), b" .,"
    )
    assert fragments.to_pylist() == [
        " one",
        ",",
        "  two",
        "...",
        " 3.5\xa0 x ",
        "",
        "end.",
    ]
    assert offsets.tolist() == [0, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            count_tokens(documents(spark, []), resolve_vocabulary_path(BYTE_VOCABULARY))
        )
        == []
    )


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.txt")


def test_query_matches_reference_tokenizer(spark, small_election):
    reference_counter = make_reference_counter(BYTE_VOCABULARY)
    assert rows(document_token_counts(spark, small_election)) == [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 1024,
        )
        for doc_id, text in sorted(
            stored(small_election, "documents", "doc_id", "text")
        )
    ]
