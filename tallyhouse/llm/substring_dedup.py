"""Exact substring deduplication: remove long repeated byte strings with a distributed suffix array.

Suffixes are partitioned into buckets by minimizer (see ``segments``), which colocates those with a
long common prefix. A first pass over the keys alone finds the buckets that may contain a repeat,
and only their text is shuffled. Each bucket gets a deep-shallow sort (see ``suffix_sort``), and
adjacent suffixes that match over the full width are repeats. Hashes are only used for partitioning;
matches are confirmed by comparing bytes.

A common passage can make a bucket too large for one task. Such skewed buckets are handled
recursively: their distinct segments are treated as texts and repartitioned by a longer minimizer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import (
    Batches,
    rebatch_by_bytes,
    run_start_mask,
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    rebatch_preserving_groups,
)
from tallyhouse.llm.corpus import (
    with_columns_evaluated_once,
    digest,
    limit_arrow_batches,
    restore_original_columns,
    pack_original_columns,
)
from tallyhouse.llm.repeated_keys import Records, find_duplicate_keys
from tallyhouse.llm.segments import Segments, split_into_segments
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.session import (
    drops_spent_stages,
    get_hot_key_rows,
    materialize,
    get_shuffle_partitions,
)

_BATCH_BYTES = 1 << 19

# Added to each segment's suffix count when sizing buckets, to account for its text in memory.
_SUFFIXES_PER_SEGMENT = 16

# Minimizer lengths as fractions of the width, for successive splits of skewed buckets. At the
# full width a bucket holds copies of a single string, which the last step deduplicates.
_GRAM_FRACTIONS = (0.32, 0.8, 1, 1)


@drops_spent_stages
def remove_repeats(
    docs: DataFrame, width: int = 200, bucket_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove from ``docs`` every byte covered by a repeated substring of ``width`` bytes.

    A substring is repeated if it also starts at any other position in the input, including
    overlapping positions and the same text. All occurrences are removed. Texts are compared as
    UTF-8 bytes, and substrings never span documents. ``bucket_suffixes`` limits how many suffixes
    a task sorts at once and does not affect the result. ``docs`` is read three times and must
    have the same row order on a retry, so pass a stored or materialized table.

    Adds these columns, overwriting any of the same name:

    - ``removed``: the maximal removed spans as (start, end) byte offsets, end exclusive;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    Null text is treated as empty, and text shorter than ``width`` is unchanged. Long texts are
    never truncated. Ids do not affect matching, so duplicate rows count as repeats and have their
    text removed. Empty input returns no rows.
    """
    if not 1 <= width <= 1 << 20:
        raise ValueError("the width must be between one byte and a mebibyte")
    limit_arrow_batches(docs.sparkSession)
    ngram_sizes = [max(1, int(width * fraction)) for fraction in _GRAM_FRACTIONS]
    input_df = pack_original_columns(docs).select(
        "original", "original.doc_id", F.col("text").cast("binary").alias("content")
    )
    candidates = _find_candidate_texts(input_df.drop("original"), width, ngram_sizes[0])
    windows = _find_repeated_windows(candidates, width, ngram_sizes, bucket_suffixes)
    spans = materialize(_merge_windows_into_spans(windows, width))

    keyed_df = input_df.withColumn("digest", digest("content"))
    joined_df = sparse_join(keyed_df, spans, ["digest"], "left", spread_by="doc_id")
    empty_array = F.array().cast("array<int>")
    docs_with_spans = with_columns_evaluated_once(
        joined_df,
        start=F.coalesce("start", empty_array),
        end=F.coalesce("end", empty_array),
    )
    output_columns = {
        "removed": F.arrays_zip("start", "end"),
        "kept_bytes": _remove_spans(whole_characters=False).cast("binary"),
        "kept_text": _remove_spans(whole_characters=True),
    }
    return restore_original_columns(docs_with_spans, output_columns)


def _find_candidate_texts(texts: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Return texts with a duplicated minimizer. ``wanted`` lists the upper 32 bits of those keys."""

    def extract_records(batches: Batches) -> Iterator[Records]:
        for batch in batches:
            owners = batch["owner"].to_numpy()
            for segments in split_into_segments(batch["content"], width, ngram_size):
                repeat_counts = 1 + segments.recurs
                yield np.repeat(segments.keys, repeat_counts), np.repeat(
                    owners[segments.rows], repeat_counts
                )

    keyed_df = texts.filter(F.length("content") >= width).withColumn(
        "owner", F.xxhash64("content").bitwiseOR(1)
    )
    duplicate_keys = find_duplicate_keys(
        keyed_df.select("owner", "content"), extract_records, within_owner=True
    )
    key_prefix = F.shiftright("key", 32).cast("int")
    prefixes_by_owner = materialize(
        duplicate_keys.groupBy("owner").agg(F.collect_set(key_prefix).alias("wanted"))
    )
    return sparse_join(
        keyed_df, prefixes_by_owner, ["owner"], spread_by="doc_id"
    ).select("content", "wanted", F.lit(False).alias("copied"))


def _find_repeated_windows(
    texts: DataFrame, width: int, ngram_sizes: Sequence[int], bucket_suffixes: int
) -> DataFrame:
    """Return the offset ranges at which repeated substrings start, as (digest, first, after)."""
    segments = materialize(_build_segments(texts, width, ngram_sizes[0]))
    suffix_count = F.sum(F.length("content") - width + _SUFFIXES_PER_SEGMENT).alias(
        "suffixes"
    )
    bucket_sizes = segments.groupBy("bucket").agg(
        suffix_count, F.count("*").alias("rows")
    )
    max_rows = get_hot_key_rows(texts.sparkSession)
    is_skewed = (F.col("suffixes") > bucket_suffixes) | (F.col("rows") > max_rows)
    skewed_buckets = materialize(bucket_sizes.filter(is_skewed).select("bucket"))
    if len(ngram_sizes) == 1 or skewed_buckets.isEmpty():
        return _find_repeats_by_suffix_sort(segments, width)

    unskewed_segments = sparse_join(
        segments, skewed_buckets, ["bucket"], "left_anti", spread_by="digest"
    )
    skewed_segments = sparse_join(
        segments, skewed_buckets, ["bucket"], "left_semi", spread_by="digest"
    )
    distinct_segments = skewed_segments.groupBy("content").agg(
        (F.max("copied") | (F.count("*") > 1)).alias("copied")
    )
    segment_windows = materialize(
        _find_repeated_windows(
            distinct_segments, width, ngram_sizes[1:], bucket_suffixes
        )
    )
    occurrences = skewed_segments.select(
        F.col("digest").alias("text"), "start", digest("content").alias("digest")
    )
    text_windows = lookup_join(
        occurrences.distinct(), segment_windows, ["digest"], spread_by="text"
    ).selectExpr("text AS digest", "start + first AS first", "start + after AS after")
    return _find_repeats_by_suffix_sort(unskewed_segments, width).unionByName(
        text_windows
    )


def _build_segments(texts: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Split texts into segments, filtering by the key prefixes in ``wanted`` if that column exists.

    Repeats are reported by digest, and two copies of a text are enough to detect a duplicate, so
    each task only splits the first two copies it reads.
    """

    def segment_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(
            _keep_two_per_digest(batches), "content", _BATCH_BYTES
        ):
            data, offsets = to_flat_bytes(batch["content"])
            has_key_filter = "wanted" in batch.schema.names
            wanted_prefixes = (
                np.sort(batch["wanted"].flatten().to_numpy())
                if has_key_filter
                else None
            )
            for segments in split_into_segments(batch["content"], width, ngram_size):
                if has_key_filter:
                    key_prefixes = (segments.keys >> 32).astype(np.int32)
                    keep_mask = (
                        wanted_prefixes.take(
                            np.searchsorted(wanted_prefixes, key_prefixes), mode="clip"
                        )
                        == key_prefixes
                    )
                    segments = Segments(*(field[keep_mask] for field in segments))
                lengths = segments.windows + width - 1
                content = data[
                    concat_ranges(offsets[segments.rows] + segments.starts, lengths)
                ]
                yield pa.record_batch(
                    {
                        "bucket": segments.keys,
                        "content": from_flat_bytes(
                            content, sizes_to_offsets(lengths), pa.binary()
                        ),
                        "digest": batch["digest"].take(segments.rows),
                        "start": segments.starts.astype(np.int32),
                        "copied": batch["copied"].take(segments.rows),
                    }
                )

    schema = "bucket long, content binary, digest binary, start int, copied boolean"
    return texts.withColumn("digest", digest("content")).mapInArrow(
        segment_batches, schema
    )


def _keep_two_per_digest(batches: Batches) -> Iterator[pa.RecordBatch]:
    digest_counts: Counter[bytes] = Counter()

    def should_keep(text_digest: bytes) -> bool:
        digest_counts[text_digest] += 1
        return digest_counts[text_digest] <= 2

    for batch in batches:
        yield batch.filter(
            np.fromiter(map(should_keep, batch["digest"].to_pylist()), bool)
        )


def _find_repeats_by_suffix_sort(segments: DataFrame, width: int) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_preserving_groups(
            batches, "bucket", "content", _BATCH_BYTES
        ):
            yield _find_repeats_in_buckets(batch, width)

    partitioned_df = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "bucket"
    )
    sorted_df = partitioned_df.sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(search_partition, "digest binary, first int, after int")


def _find_repeats_in_buckets(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Find repeated windows by sorting the suffixes of complete buckets.

    Identical segments are sorted only once and are marked as repeated in full.
    """
    encoded = batch["content"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    data, offsets = to_flat_bytes(encoded.dictionary)
    starts = offsets[:-1]
    window_counts = np.diff(offsets) - width + 1
    is_duplicate = (
        np.bincount(segment_ids, 1 + batch["copied"].to_numpy(zero_copy_only=False)) > 1
    )
    repeat_mask = np.zeros(len(data), bool)
    repeat_mask[concat_ranges(starts[is_duplicate], window_counts[is_duplicate])] = True

    buckets = np.empty(len(starts), np.int64)
    buckets[segment_ids] = batch["bucket"].to_numpy()
    bucket_starts, bucket_sizes = find_runs(run_start_mask(buckets))
    suffix_counts = window_counts * np.repeat(
        ~np.logical_and.reduceat(is_duplicate, bucket_starts), bucket_sizes
    )
    suffix_array = sort_suffixes(
        data,
        concat_ranges(starts, suffix_counts),
        np.add.reduceat(suffix_counts, bucket_starts),
        width,
    )
    ties = np.flatnonzero(suffix_array.tied)
    repeat_mask[suffix_array.positions[ties]] = repeat_mask[
        suffix_array.positions[ties - 1]
    ] = True

    is_run_start = run_start_mask(repeat_mask)
    is_run_start[starts] = True
    run_starts, run_sizes = find_runs(is_run_start)
    run_starts, run_sizes = (
        run_starts[repeat_mask[run_starts]],
        run_sizes[repeat_mask[run_starts]],
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    runs_per_row = np.diff(run_offsets)[segment_ids]
    rows = np.repeat(np.arange(len(batch)), runs_per_row)
    run_ids = concat_ranges(run_offsets[segment_ids], runs_per_row)
    repeat_starts = (
        batch["start"].to_numpy()[rows]
        + run_starts[run_ids]
        - starts[segment_ids[rows]]
    )
    bounds = {
        "first": repeat_starts.astype(np.int32),
        "after": (repeat_starts + run_sizes[run_ids]).astype(np.int32),
    }
    return pa.record_batch({"digest": batch["digest"].take(rows)} | bounds)


def _merge_windows_into_spans(windows: DataFrame, width: int) -> DataFrame:
    """Merge windows into maximal byte spans, returned as ``start`` and ``end`` arrays per digest.

    The window ranges are disjoint, so their starts and ends can be sorted independently.
    """
    bounds_df = windows.groupBy("digest").agg(
        F.collect_set("first").alias("starts"),
        F.collect_set(F.col("after") + (width - 1)).alias("ends"),
    )
    return with_columns_evaluated_once(
        bounds_df, starts=F.sort_array("starts"), ends=F.sort_array("ends")
    ).selectExpr(
        "digest",
        "filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true)) AS start",
        "filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true)) AS end",
    )


def _remove_spans(whole_characters: bool) -> Column:
    """Return ``content`` with the spans removed, as a string that is not validated as UTF-8."""
    content = F.col("content")

    def count_partial_bytes(start: Column, end: Column, pattern: str) -> Column:
        boundary_hex = F.hex(F.substring(content, start + 1, end - start))
        return (F.length(F.regexp_extract(boundary_hex, pattern, 0)) / 2).cast("int")

    def slice_content(start: Column, end: Column) -> Column:
        if whole_characters:
            # Match on hex to trim leading continuation bytes and an incomplete trailing character.
            leading_bytes = count_partial_bytes(start, start + 3, "^([89AB].)*")
            incomplete_char_pattern = "([C-F].|[EF].[89AB].|F.[89AB].[89AB].)$"
            trailing_bytes = count_partial_bytes(
                F.greatest(start, end - 3), end, incomplete_char_pattern
            )
            start = start + leading_bytes
            end = end - trailing_bytes
        return F.substring(content, start + 1, end - start).cast("string")

    starts = F.array_prepend("end", 0)
    ends = F.array_append("start", F.length(content))
    return F.array_join(F.zip_with(starts, ends, slice_content), "")
