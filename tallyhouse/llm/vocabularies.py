"""Load tokenizer files and split text at boundaries that preserve its tokenization."""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.buffers import (
    balanced_slices,
    byte_lengths,
    from_flat_bytes,
    to_flat_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ENCODE_BATCH_SIZE = 1 << 14
_FRAGMENT_CACHE_SIZE = 400_000

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Possible final UTF-8 bytes of a whitespace character or SPACE_MARK. No such character is above
# U+3000.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True
_MAY_END_SPACE[SPACE_MARK.encode()[-1]] = True

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 upwards.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Latin, Greek and Cyrillic words, which the byte-level BPE pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſΑ-Ρα-ωА-я]+")


def resolve_vocabulary_path(
    name: str, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR] if directory is None else directory)
        / name
    )


def broadcast_vocabulary(
    spark: SparkSession, path: str | os.PathLike
) -> Broadcast[bytes]:
    """Broadcast a tokenizer file, which is only a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class JsonVocabulary:
    """A ``tokenizers`` wrapper that encodes without truncating, padding or adding special tokens.

    Texts are split only if the tokenizer is plain byte-level BPE; otherwise they are encoded whole.
    """

    def __init__(self, content: bytes) -> None:
        # Spark gives each task one core; the library's own threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_bpe = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.rstrip or token.single_word for token in added_tokens)
            and not any(token.content.strip().isalpha() for token in added_tokens)
        )
        added_chars = "".join(token.content for token in added_tokens)
        separators = (
            set(f" \n{string.punctuation}") - set(added_chars) if is_plain_bpe else ()
        )
        self._cut_before = "".join(separators).encode()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable fragments. See ``split_at_token_boundaries``."""
        return split_at_token_boundaries(texts, self._cut_before)

    def lengths(self, fragments: list[str]) -> list[int]:
        """Return the token count of each fragment."""
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        return [len(encoding) for encoding in encodings]

    def ids(self, fragments: list[str]) -> list[list[int]]:
        """Return the token ids of each fragment.

        Plain words go directly to the BPE model, since the other pipeline steps cannot affect them.
        """
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_fragment(fragment: str) -> list[int]:
            if not (self._cut_before and _PLAIN_WORD.fullmatch(fragment)):
                return encode(fragment, add_special_tokens=False).ids
            byte_level_text, _ = codecs.charmap_decode(
                fragment.encode(), "strict", _BYTE_ALPHABET
            )
            return [token.id for token in tokenize(byte_level_text)]

        return [encode_fragment(fragment) for fragment in fragments]


class PieceVocabulary:
    """A SentencePiece model wrapper. Texts may be split at spaces if no piece spans words."""

    def __init__(self, content: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        adds_prefix_space = processor.normalize("a") == SPACE_MARK + "a"
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        self._cut_before = b" " if adds_prefix_space and not spans_words else b""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts with ``split_at_token_boundaries`` and drop the space at each split point.

        The model adds that space back as a prefix when encoding.
        """
        fragments, offsets = split_at_token_boundaries(texts, self._cut_before)
        is_first = np.zeros(len(fragments), bool)
        is_first[offsets[:-1]] = True
        return (
            pc.if_else(is_first, fragments, pc.utf8_slice_codeunits(fragments, 1)),
            offsets,
        )

    def lengths(self, fragments: list[str]) -> list[int]:
        """Return the token count of each fragment."""
        return [len(ids) for ids in self._processor.encode(fragments, num_threads=1)]


class FragmentCache:
    """A per-task cache that memoizes a function over text fragments.

    Cache misses are passed to the function in sorted order, in batches sized by bytes. Only the
    first ``_FRAGMENT_CACHE_SIZE`` distinct fragments are cached, which covers the common words.
    """

    def __init__(self, compute: Callable[[list[str]], list], kind: pa.DataType) -> None:
        self._compute = compute
        self._known = pa.array([], pa.string())
        self._results = pa.array([], kind)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        """Return the result for each fragment, computing only the cache misses."""
        # Arrow's allocator would otherwise retain the tables from several earlier calls.
        pa.default_memory_pool().release_unused()
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        order = pc.sort_indices(dict_array.dictionary[num_cached:]).to_numpy()
        misses = dict_array.dictionary[num_cached:].take(order)
        batch_results = [
            pa.array(self._compute(misses[batch].to_pylist()), self._results.type)
            for batch in balanced_slices(byte_lengths(misses), _ENCODE_BATCH_SIZE)
        ]
        new_results = pa.concat_arrays([self._results[:0], *batch_results]).take(
            np.argsort(order)
        )
        results = pa.concat_arrays([self._results, new_results])
        self._known = dict_array.dictionary[:_FRAGMENT_CACHE_SIZE]
        self._results = results[:_FRAGMENT_CACHE_SIZE]
        return results.take(dict_array.indices[num_cached:])


def split_at_token_boundaries(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions that preserve their tokenization.

    Splitting before a byte in ``separators`` is safe if it follows an ASCII letter, or if it is
    whitespace and follows any non-whitespace character.

    Returns the fragments and the offset of each text's first fragment. Every text, even an empty
    one, yields at least one fragment. A span with no safe split point is left intact.
    """
    data, offsets = to_flat_bytes(texts)
    separator_table = bytes(byte in separators for byte in range(256))
    is_separator = np.frombuffer(bytearray(data).translate(separator_table), bool)
    non_empty = np.diff(offsets) > 0
    is_separator[offsets[:-1][non_empty]] = is_separator[offsets[1:][non_empty] - 1] = (
        False
    )
    splits = np.flatnonzero(is_separator)
    prev = data[splits - 1]
    splits = splits[
        _IS_ASCII_LETTER[prev] | (_MAY_END_SPACE[data[splits]] & ~_MAY_END_SPACE[prev])
    ]
    return split_into_fragments(data, offsets, splits)


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, splits: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split a flat text buffer at the text ``offsets`` and the byte positions in ``splits``.

    Returns the fragments and the offset of each text's first fragment.
    """
    insert_indices = np.searchsorted(splits, offsets)
    fragments = from_flat_bytes(
        data, np.insert(splits, insert_indices, offsets), pa.string()
    )
    return fragments, insert_indices + np.arange(len(offsets))
