"""Document generators and helpers for the tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.frames import to_struct_type

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  leading and   trailing  ",
    "no\xa0break\u2003space \u3000 stays\x85 inside\x1c words",
    "naïve ÉCOLE 日本語のテキスト 🙂🙂 e\u0301 \ufeff\ufffd",
    "nul\x00byte \x00",
    "it's <|endoftext|> <s> </s> <unk> ▁mark ▁ end\n\n\n  \nline",
    "a" * 700,
    "ab " * 400,
]

# Names that operators use for their output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "original words tokens grams windows mask lines score kept n_words n_tokens n_bytes digest"
    " owner content start end removed spans redacted certain candidates reached nearest lang_pred"
    " piece length offset node root label component_id bucket template at band a.b"
).split()


def random_text(
    rng: random.Random, num_words: int, letters: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, varied enough that two texts will not match by chance."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def random_sentences(rng: random.Random, vocabulary: list[str], count: int) -> str:
    """Generate ``count`` ten-word sentences from the vocabulary."""
    return " ".join(" ".join(rng.choices(vocabulary, k=10)) + "." for _ in range(count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_token_boundary_texts(count: int) -> list[str]:
    """Generate random strings from fragments that exercise token boundaries."""
    rng = random.Random(count)
    parts = [*"    \n\n\t\r\x85\xa0\u2028\u3000▁éà日🙂\U000e0041.,!7aaes"]
    parts += ["'s", "the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return to_struct_type(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    extra_columns = [
        F.lit("clash").alias(name)
        for name in _CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def stored(folder: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_built_in_only(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
