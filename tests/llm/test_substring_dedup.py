from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.segments import split_into_segments
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


def brute_force(texts, window_size):
    """Yield the duplicate byte spans and the remaining chunks for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    for content in encoded_texts:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        chunks = [
            content[slice(*run.span())] for run in re.finditer(b"[^x]+", duplicate_mask)
        ]
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], chunks


def assert_equals_brute_force(spark, docs, window_size, **options):
    deduplicated_df = remove_repeats(
        with_conflicting_columns(documents(spark, docs)), window_size, **options
    )
    actual = Counter(
        (
            doc_id,
            tuple((span["start"], span["end"]) for span in spans),
            retained_bytes,
            text,
        )
        for doc_id, spans, retained_bytes, text in rows(
            deduplicated_df, "doc_id", *deduplicated_df.columns[-3:]
        )
    )
    expected = brute_force([text for _, text in docs], window_size)
    assert actual == Counter(
        (
            doc_id,
            tuple(spans),
            b"".join(chunks),
            "".join(chunk.decode(errors="ignore") for chunk in chunks),
        )
        for (doc_id, _), (spans, chunks) in zip(docs, expected, strict=True)
    )


@pytest.mark.parametrize("depth", [1, 8, 9, 30, 200])
@pytest.mark.parametrize("letters", [b"a", b"\x00\xff", b"abcdefgh"])
def test_suffixes_are_sorted_within_each_bucket(depth, letters):
    rng = random.Random(depth)
    block = bytes(rng.choices(letters, k=260))
    data = b"".join(block[: rng.randint(20, 260)] for _ in range(25))
    positions = np.array(rng.sample(range(len(data) - depth + 1), 2000))
    bucket_sizes = np.array([1, 0, 1500, 499])
    suffix_array = sort_suffixes(
        np.frombuffer(data, np.uint8), positions, bucket_sizes, depth
    )
    for bucket in (slice(0, 1), slice(1, 1501), slice(1501, 2000)):
        assert sorted(suffix_array.positions[bucket]) == sorted(positions[bucket])
        prefixes = [data[i : i + depth] for i in suffix_array.positions[bucket]]
        assert prefixes == sorted(prefixes)
        assert suffix_array.tied[bucket].tolist() == [
            a == b for a, b in pairwise([None, *prefixes])
        ]


def test_segments_cover_each_window_once_and_equal_windows_share_a_key():
    rng = random.Random(1)
    long_text = random_text(rng, 12_000).encode()
    texts = [b"", long_text, b"short", long_text[777:50_000], b"ab" * 300]
    keys_by_window = defaultdict(set)
    covered_positions = []
    for segments in split_into_segments(pa.array(texts), 40, 12):
        for row, start, n_windows, key, _ in zip(*segments, strict=True):
            for i in range(start, start + n_windows):
                keys_by_window[texts[row][i : i + 40]].add(key)
                covered_positions.append((row, i))
    assert covered_positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 39)
    ]
    assert all(len(window_keys) == 1 for window_keys in keys_by_window.values())


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(2)
    passage = random_text(rng, 70)
    base_text = random_text(rng, 500)
    long_text = random_text(rng, 40_000)
    at_threshold = random_text(rng, 60)[:200]
    below_threshold = random_text(rng, 60)[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(rng, 30)} {passage} {random_text(rng, n)}" for n in range(10)),
        *(apply_random_edits(rng, base_text, 8) for _ in range(6)),
        *(
            f"{delimiter}{substring}{delimiter}"
            for substring in (at_threshold, below_threshold)
            for delimiter in "XY"
        ),
        *(long_text, long_text[32_000:33_500] + "!" + long_text[-300:]),
        *("z" * 200, "y" * 201, "xw" * 100 + "x"),
        *(passage[:150], passage[150:300]),
        *(
            f"{multibyte_char}{passage[::-1]}{multibyte_char}"
            for multibyte_char in ("é", "è", "©", "🙂", "🙃")
        ),
    ]
    duplicate_text = random_text(rng, 80)
    docs = [
        *enumerate(texts),
        (None, base_text[:400]),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_text(rng, 80)),
    ]
    assert_equals_brute_force(spark, docs, 200)


def test_skewed_buckets_are_split_without_changing_result(spark):
    rng = random.Random(3)
    passage = random_text(rng, 15)
    texts = [
        f"{random_text(rng, 6)} {passage[: rng.randint(20, 90)]}." for _ in range(150)
    ]
    docs = list(enumerate([*texts, "a" * 300, "a" * 200]))
    assert_equals_brute_force(spark, docs, 40, bucket_suffixes=30)


def test_deduplicates_without_broadcast(large_scale_spark):
    rng = random.Random(4)
    docs = [(doc_id, random_text(rng, 8, letters="aé")) for doc_id in range(40)]
    assert_equals_brute_force(large_scale_spark, [*docs, (None, None)], 17)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(documents(spark, []))) == []


def test_query_matches_brute_force(spark, small_election):
    docs = sorted(stored(small_election, "documents", "doc_id", "text"))
    expected = brute_force([text for _, text in docs], 200)
    assert rows(repeated_substrings(spark, small_election)) == [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(chunks)).hexdigest(),
        )
        for (doc_id, text), (spans, chunks) in zip(docs, expected, strict=True)
    ]
