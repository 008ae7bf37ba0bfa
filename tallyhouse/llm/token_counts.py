"""Count tokens per document without storing the tokens.

An Arrow UDF processes texts in batches of equal byte size and splits them at safe token boundaries,
so the tokenizer never receives a long text in one call. Fragments missing from the task's cache
are encoded, also in batches sized by bytes. Only the counts are returned to the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import balanced_slices, byte_lengths
from tallyhouse.llm.corpus import (
    limit_arrow_batches,
    restore_original_columns,
    pack_original_columns,
)
from tallyhouse.llm.vocabularies import (
    FragmentCache,
    JsonVocabulary,
    PieceVocabulary,
    broadcast_vocabulary,
)

_READERS = {".json": JsonVocabulary, ".model": PieceVocabulary}


def count_tokens(
    docs: DataFrame, vocabulary_path: str | os.PathLike, batch_bytes: int = 6 << 20
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to ``docs``, overwriting them if they exist.

    ``vocabulary_path`` is a ``tokenizers`` .json file or a SentencePiece .model file. Counts match
    that library's output for the full text, without BOS/EOS tokens, truncation or padding; special
    tokens in the text get the library's default handling. ``batch_bytes`` limits memory use and
    does not affect the result.

    Null text is treated as empty and has no tokens. Rows are counted independently, so null ids
    and duplicate rows are allowed. Empty input returns no rows.
    """
    vocabulary_cls = _READERS.get(Path(vocabulary_path).suffix)
    if vocabulary_cls is None:
        raise ValueError(f"{vocabulary_path} is neither a .json nor a .model file")
    limit_arrow_batches(docs.sparkSession)
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary_cls(vocabulary_broadcast.value)
        length_cache = FragmentCache(encoder.lengths, pa.int32())
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for rows in balanced_slices(byte_lengths(texts), batch_bytes):
                fragments, offsets = encoder.split(texts[rows])
                counts[rows] = np.add.reduceat(
                    length_cache(fragments).to_numpy(), offsets[:-1]
                )
            yield pa.array(counts)

    count_cols = {
        "n_bytes": F.octet_length("text").cast("long"),
        "n_tokens": token_count("text"),
    }
    return restore_original_columns(pack_original_columns(docs), count_cols)
