from __future__ import annotations

import random
from itertools import pairwise, product

import pytest

from tallyhouse.llm.license_templates import COMMON_LICENSES, Template
from tallyhouse.llm.licenses import required_band_count, find_licenses, scan_licenses
from tallyhouse.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


def test_band_count_is_minimal_for_target_miss_probability():
    band_count = required_band_count(0.5, 2, 0.001)
    assert 0.75**band_count <= 0.001 < 0.75 ** (band_count - 1)


def test_detects_every_template_at_every_offset_without_false_positives(spark):
    rng = random.Random(1)
    cases = list(product(COMMON_LICENSES, range(5), (0, 7)))
    texts = [
        f"{random_text(rng, before)}\n{t.text.upper()} {random_text(rng, after)}"
        for t, before, after in cases
    ]
    matches_df = find_licenses(documents(spark, enumerate(texts)))
    assert rows(matches_df, "doc_id", "license", "start_word", "containment") == [
        (doc_id, template.license, before, 1.0)
        for doc_id, (template, before, _) in enumerate(cases)
    ]
    assert_built_in_only(matches_df)


def test_edited_passages_are_matched_by_exact_containment(spark):
    rng = random.Random(2)
    words = random_text(rng, 61).split()
    template_bigrams = set(pairwise(words))
    texts = []
    expected = []
    for doc_id in range(150):
        edited_words = list(words)
        for i in rng.sample(range(61), rng.randint(0, 9)):
            edited_words[i] = "zz"
        texts.append(
            f"{random_text(rng, doc_id)} {' '.join(edited_words)} {random_text(rng, 30)}"
        )
        expected.append(
            (
                doc_id,
                len(template_bigrams & set(pairwise(edited_words)))
                / len(template_bigrams),
            )
        )
    scattered_text = " ".join(
        " ".join([*words[i : i + 3], random_text(rng, 20)]) for i in range(59)
    )
    custom_templates = [Template("Own", "restricted", " ".join(words))]
    matches_df = find_licenses(
        documents(spark, enumerate([*texts, scattered_text])), custom_templates
    )
    assert rows(matches_df, "doc_id", "containment") == [
        row for row in expected if row[1] >= 0.85
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"Under the MIT License. {random_text(random.Random(3), 100_000)}. All rights reserved."
    notices = [
        (50, long_text),
        (51, "CC BY 4.0"),
        (51, "CC BY 4.0"),
        (51, "rights"),
        (None, "CC0 1.0"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), *notices])
        )
    )
    assert rows(scanned_df) == [
        *((doc_id, 0, "", None) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (50, 2, "All-Rights-Reserved,MIT", "reserved"),
        (51, 0, "", None),
        (51, 1, "CC-BY-4.0", "permissive"),
        (51, 1, "CC-BY-4.0", "permissive"),
        (None, 1, "CC0-1.0", "public_domain"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(documents(spark, []))) == []


def test_rejects_template_too_short_for_recall_guarantee(spark):
    with pytest.raises(ValueError, match="three words"):
        find_licenses(
            documents(spark, []), [Template("Own", "restricted", "Too short")]
        )


def test_sharded_template_index_returns_same_matches(spark):
    docs_df = documents(
        spark, enumerate(f"see {template.text} here" for template in COMMON_LICENSES)
    )
    sharded_matches_df = find_licenses(docs_df, index_rows=4000)
    assert sharded_matches_df.inputFiles()
    assert rows(sharded_matches_df) == rows(find_licenses(docs_df))


def test_rejects_template_too_long_to_index(spark):
    custom_templates = [
        Template("Own", "restricted", random_text(random.Random(4), 12_001))
    ]
    with pytest.raises(ValueError, match="over 12000 words"):
        find_licenses(documents(spark, []), custom_templates)


def test_empty_template_list_matches_nothing(spark):
    assert rows(scan_licenses(documents(spark, [(1, "CC0 1.0")]), [])) == [
        (1, 0, "", None)
    ]


def test_query_matches_substring_search(spark, medium_election):
    def search_licenses(text):
        matches = {
            template.license
            for template in COMMON_LICENSES
            if template.text.lower() in text.lower()
        }
        return ",".join(sorted(matches))

    docs = sorted(stored(medium_election, "documents", "doc_id", "text"))
    expected = [(doc_id, search_licenses(text)) for doc_id, text in docs]
    assert any(licenses for _, licenses in expected)
    assert (
        rows(document_licenses(spark, medium_election), "doc_id", "licenses")
        == expected
    )
