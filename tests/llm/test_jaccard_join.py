from __future__ import annotations

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyhouse.llm.parity_sketch import generate_block_keys, build_shingle_sets
from tallyhouse.llm.queries import (
    NEAR_DUPLICATE_DOCUMENTS_SQL,
    near_duplicate_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import query, rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force(docs, size, threshold):
    shingle_sets = [shingle_set(text, size) for _, text in docs]
    component_ids = [doc_id for doc_id, _ in docs]
    for a, b in combinations(range(len(docs)), 2):
        if None not in (component_ids[a], component_ids[b]) and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return Counter(
        zip(
            (doc_id for doc_id, _ in docs),
            map(len, shingle_sets),
            component_ids,
            strict=True,
        )
    )


def make_near_duplicates(rng, sizes, cluster_size):
    base_texts = [random_text(rng, size) for size in sizes]
    return [
        apply_random_edits(rng, base_text, rng.randint(0, 1 + size // 30))
        for base_text, size in zip(base_texts, sizes, strict=True)
        for _ in range(cluster_size)
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingle_set_sizes_match_reference(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a A b B a a",
        "x \x00x \x00\x00x abcdefgh",
    ]
    actual = build_shingle_sets(pa.array(texts), size).sizes
    assert actual.tolist() == [len(shingle_set(text, size)) for text in texts]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_similar_sets_share_enough_block_keys_to_be_candidates(threshold):
    rng = random.Random(1)
    for size in [*range(1, 130), 400, 1000]:
        words = [f"w{rng.random()}" for _ in range(4 * size)]
        max_size = int(size / Fraction(str(threshold)))
        texts = pa.array([" ".join(words[:size]), " ".join(words[:max_size])])
        bands = list(
            generate_block_keys(build_shingle_sets(texts, 1), Fraction(str(threshold)))
        )
        small, large = (
            [(set(b.keys[b.rows == n]), b.spare[n]) for b in bands] for n in (0, 1)
        )
        assert any(
            len(keys & large[0][0]) > max(slack, large[0][1]) for keys, slack in small
        )


@pytest.mark.parametrize(
    "size, threshold, tile_bytes", [(3, 0.9, 1 << 21), (5, 0.8, 6000)]
)
def test_components_match_brute_force(spark, size, threshold, tile_bytes):
    rng = random.Random(size)
    boilerplate = random_text(rng, 60)
    edit_chain = [random_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *make_near_duplicates(rng, [2, 6, 12, 20, 33, 50, 75, 120, 300], 6),
        *make_near_duplicates(rng, [90], 70),
        *make_near_duplicates(rng, [30_000], 2),
        *(f"{boilerplate} {random_text(rng, rng.randint(0, 25))}" for _ in range(40)),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        edit_chain[0].upper().replace(" ", "\n"),
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts, start=-5),
        (None, edit_chain[0]),
        (900, edit_chain[1]),
        (900, edit_chain[1]),
    ]
    components_df = jaccard_components(
        with_conflicting_columns(documents(spark, docs)), size, threshold, tile_bytes
    )
    assert Counter(rows(components_df)) == brute_force(docs, size, threshold)


def test_links_pair_at_exact_threshold_without_broadcast(large_scale_spark):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "b c d e f g h i j k"),
    ]
    components_df = jaccard_components(
        documents(large_scale_spark, docs), words=1, threshold=0.9
    )
    assert rows(components_df) == [(1, 10, 1), (2, 9, 1), (3, 10, 3)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(2), 100)
    docs = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "original") == [
        (doc_id, "clash") for doc_id in (2, 5, 6, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_election):
    expected = sorted(query(medium_election, NEAR_DUPLICATE_DOCUMENTS_SQL))
    assert rows(near_duplicate_documents(spark, medium_election)) == expected
