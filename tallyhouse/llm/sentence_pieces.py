"""SentencePiece encoding and decoding. Encoding runs Viterbi over an Aho-Corasick automaton.

The automaton scans each word once. At each position, its output links list the pieces that end
there, and each piece relaxes the best score for that position.

In a unigram model, an edge's score is its piece's log probability. BPE scores are merge ranks, so
maximizing their sum does not reproduce BPE. However, a sequence of pieces is a BPE encoding if and
only if every adjacent pair is the encoding of its own concatenation. For BPE, an edge therefore has
zero cost after a compatible piece and is disallowed otherwise, which makes the same pass exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.buffers import (
    Batches,
    rebatch_by_bytes,
    balanced_slices,
    to_flat_bytes,
)
from tallyhouse.llm.corpus import (
    limit_arrow_batches,
    restore_original_columns,
    text_or_empty,
)
from tallyhouse.llm.vocabularies import (
    SPACE_MARK,
    FragmentCache,
    broadcast_vocabulary,
    split_into_fragments,
)

_BATCH_BYTES = 6 << 20
_DECODE_BATCH_SIZE = 1 << 20
_NEIGHBOR_CACHE_SIZE = 1 << 10
_TRANSITION_CACHE_SIZE = 40
_MAX_CACHED_LENGTH = 64

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Matches the surrogates that Python's "surrogateescape" handler emits for invalid UTF-8 bytes.
_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class _BoundedCache(dict):
    """Memoizes a string function in a dict, as a lookup is faster than a call. Clears when full."""

    __slots__ = ("_compute", "_limit")

    def __init__(self, compute: Callable[[str], object], limit: float) -> None:
        self._compute, self._limit = compute, limit

    def __missing__(self, text: str) -> object:
        if len(self) >= self._limit:
            self.clear()
        result = self._compute(text)
        if len(text) <= _MAX_CACHED_LENGTH:
            self[text] = result
        return result


class _State(dict):
    """An automaton state, mapping each input character to the next state.

    ``outputs`` is the flattened chain of output links: one edge for every piece that ends at this
    state, longest first.
    """

    __slots__ = ("failure", "outputs")

    def __missing__(self, character: str) -> _State:
        next_state = self if self.failure is None else self.failure[character]
        if len(self) < _TRANSITION_CACHE_SIZE:
            self[character] = next_state
        return next_state


def _build_automaton(edges: Mapping[str, tuple]) -> _State:
    """Build one state per piece prefix, linking shorter prefixes first, and return the root."""
    root = _State()
    root.failure, root.outputs = None, ()
    states = {"": root}
    prefixes = {piece[:end] for piece in edges for end in range(1, len(piece) + 1)}
    for prefix in sorted(prefixes, key=len):
        parent, state = states[prefix[:-1]], _State()
        state.failure = root if parent is root else parent.failure[prefix[-1]]
        direct_outputs = (edges[prefix],) if prefix in edges else ()
        state.outputs = direct_outputs + state.failure.outputs
        states[prefix] = parent[prefix[-1]] = state
    return root


class Segmenter:
    """Splits normalized text into vocabulary pieces and individual unknown characters."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool) -> None:
        self._scores = scores
        self._by_merging = by_merging
        self._histories = _BoundedCache(self._history, len(scores))
        # An unknown character that occurs inside a longer piece still needs its own edge.
        unknown_scores = dict.fromkeys(
            "".join(scores), min(scores.values()) - _UNKNOWN_PENALTY
        )
        edges = {}
        for piece, score in (unknown_scores | dict(scores)).items():
            may_follow = _BoundedCache(
                partial(self._may_follow, piece), _NEIGHBOR_CACHE_SIZE
            )
            edges[piece] = piece, len(piece), score, may_follow
        self._text = ""
        self._states = [_build_automaton(edges)]
        self._best = [0.0]
        self._last = [""]

    def split(self, text: str) -> list[str]:
        """Return the best segmentation of the text, breaking ties by longer trailing pieces.

        Work on the prefix shared with the previous text is reused, so sorted input is fastest.
        """
        by_merging = self._by_merging
        states = self._states
        best_scores = self._best
        last_pieces = self._last
        prefix_length = 0
        for new_char, cached_char in zip(text, self._text, strict=False):
            if new_char != cached_char:
                break
            prefix_length += 1
        del (
            states[prefix_length + 1 :],
            best_scores[prefix_length + 1 :],
            last_pieces[prefix_length + 1 :],
        )
        self._text, state = text, states[-1]
        for character in text[prefix_length:]:
            state = state[character]
            # A character that occurs in no piece has no outputs; all paths restart after it.
            best_score, best_piece = 0.0, ""
            for piece, length, score, may_follow in state.outputs:
                if by_merging:
                    if may_follow[last_pieces[-length]]:
                        best_piece = piece
                        break
                elif not best_piece or best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    best_piece = piece
            states.append(state)
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        path, end = [], len(text)
        while end:
            piece = last_pieces[end] or text[end - 1]
            path.append(piece)
            end -= len(piece)
        return path[::-1]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each stage of merging a piece."""
        parts, history = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(merge_scores, default=-inf)
            history.append((parts[0], parts[-1], best_score))
            if best_score == -inf:
                return history
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _may_follow(self, piece: str, previous_piece: str) -> bool:
        """Check that BPE reproduces both pieces: replay their merges and fail if one crosses them."""
        right_history = self._histories[piece]
        if right_history[-1][0] != piece or not previous_piece:
            return right_history[-1][0] == piece
        left_history = self._histories[previous_piece]
        left_index = 0
        right_index = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_index],
                right_history[right_index],
            )
            if left_score < self._scores.get(tail + head, -inf) >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1


def encode_pieces(
    docs: DataFrame, model_path: str | os.PathLike, verify: bool = False
) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``ids``, an array of the model's piece ids.

    The ids match those of the SentencePiece library, without BOS or EOS tokens. The library is
    only used to load ``model_path`` and normalize text. Models with user-defined symbols are not
    supported. With ``verify``, each task also decodes the ids, and a ``round_trip`` column
    indicates whether the result equals the original text.

    Null or empty text produces an empty array. Each row is encoded in full and independently, so
    arbitrary other columns and duplicate rows are allowed. Output columns overwrite existing
    columns of the same name. Empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        encode = _build_encoder(processor)
        decode = _build_decoder(processor)
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            columns = {"original": batch["original"], "ids": encode(batch["text"])}
            if verify:
                columns["round_trip"] = pc.equal(decode(columns["ids"]), batch["text"])
            yield pa.record_batch(columns)

    output_types = {"ids": "array<int>"} | ({"round_trip": "boolean"} if verify else {})
    input_df = docs.select(_pack_columns_except("text"), text_or_empty())
    placeholder_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in output_types.items()
    )
    encoded_df = input_df.mapInArrow(
        encode_batches, input_df.select("original", *placeholder_columns).schema
    )
    return restore_original_columns(
        encoded_df, {name: F.col(name) for name in output_types}
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Decode the ``ids`` column of ``encoded_df`` into a ``text`` column.

    Control pieces produce no output. Null and out-of-range ids decode as the unknown piece, and
    each invalid UTF-8 byte as U+FFFD. A null array decodes to an empty string. An existing
    ``text`` column is overwritten. Empty input returns no rows.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    model_broadcast = broadcast_vocabulary(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        decode = _build_decoder(
            SentencePieceProcessor(model_proto=model_broadcast.value)
        )
        for batch in batches:
            for rows in balanced_slices(
                batch["ids"].value_lengths().to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield batch[rows].append_column("text", decode(batch["ids"][rows]))

    ids = F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    input_df = encoded_df.select(_pack_columns_except("ids"), ids)
    decoded_df = input_df.mapInArrow(
        decode_batches, input_df.withColumn("text", F.lit("")).schema
    )
    return restore_original_columns(
        decoded_df, {"ids": F.col("ids"), "text": F.col("text")}
    )


def _pack_columns_except(excluded_column: str) -> Column:
    return F.struct("*").dropFields(excluded_column).alias("original")


def _build_encoder(model: SentencePieceProcessor) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as arrays of ids.

    Texts are split between bytes that are never adjacent in a piece, and each fragment is
    segmented once.
    """
    special_predicates = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    all_ids = list(range(len(model)))
    regular_ids = np.flatnonzero(
        ~np.any([predicate(all_ids) for predicate in special_predicates], axis=0)
    ).tolist()
    pieces = [
        piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(regular_ids)
    ]
    scores = model.get_score(regular_ids)
    # BPE merge ranks are integers, whereas unigram log probabilities are not.
    by_merging = all(score.is_integer() for score in scores)
    segmenter = Segmenter(dict(zip(pieces, scores, strict=True)), by_merging)

    unk_id = model.unk_id()
    byte_ids = [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
    ids_by_piece = _BoundedCache(
        lambda character: [byte_ids[byte] for byte in character.encode()], inf
    )
    ids_by_piece.update(
        (piece, [piece_id]) for piece, piece_id in zip(pieces, regular_ids, strict=True)
    )

    def encode_fragments(texts: list[str]) -> list[list[int]]:
        return [
            [
                piece_id
                for piece in segmenter.split(text)
                for piece_id in ids_by_piece[piece]
            ]
            for text in texts
        ]

    encode_cached = FragmentCache(encode_fragments, pa.list_(pa.int32()))
    is_joinable = np.zeros((256, 256), bool)
    is_joinable[:, _CONTINUATION_BYTES] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_joinable[pair] = True

    def encode(texts: pa.Array) -> pa.ListArray:
        normalized = [
            model.normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts
        ]
        data, offsets = to_flat_bytes(pa.array(normalized, pa.string()))
        split_points = np.flatnonzero(~is_joinable[data[:-1], data[1:]]) + 1
        fragments, fragment_offsets = split_into_fragments(data, offsets, split_points)
        encoded = encode_cached(fragments)
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()[fragment_offsets]
        # Without byte fallback, consecutive unknown characters collapse into a single piece.
        repeated_unk_indices = (
            np.flatnonzero((ids[1:] == unk_id) & (ids[:-1] == unk_id)) + 1
        )
        drop_indices = np.setdiff1d(repeated_unk_indices, id_offsets)
        id_offsets = id_offsets - np.searchsorted(drop_indices, id_offsets).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(id_offsets, np.delete(ids, drop_indices))

    return encode


def _build_decoder(model: SentencePieceProcessor) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes arrays of ids into texts."""
    all_ids = list(range(len(model)))
    pieces = model.id_to_piece(all_ids)
    unk_id = model.unk_id()
    piece_bytes = np.array(
        [piece.replace(SPACE_MARK, " ").encode() for piece in pieces], object
    )
    is_control = np.array(model.is_control(all_ids))
    piece_bytes[is_control] = b""
    piece_bytes[unk_id] = model.decode([unk_id]).encode()
    for piece_id in np.flatnonzero(model.is_byte(all_ids)):
        piece_bytes[piece_id] = bytes([int(pieces[piece_id][1:-1], 16)])
    adds_dummy_prefix = model.normalize("a") == SPACE_MARK + "a"

    def decode_ids(ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(pieces)), ids, unk_id)
        non_control_ids = ids[~is_control[ids]]
        has_dummy_prefix = (
            adds_dummy_prefix
            and len(non_control_ids) > 0
            and pieces[non_control_ids[0]].startswith(SPACE_MARK)
        )
        # Bytes separated by a control piece must not combine into one character.
        runs = np.split(piece_bytes[ids], np.flatnonzero(is_control[ids]))
        text = "".join(
            b"".join(run.tolist()).decode(errors="surrogateescape") for run in runs
        )
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", text[has_dummy_prefix:]
        )

    def decode(id_arrays: pa.ListArray) -> pa.Array:
        return pa.array(
            [decode_ids(ids.values.fill_null(-1).to_numpy()) for ids in id_arrays],
            "string",
        )

    return decode
