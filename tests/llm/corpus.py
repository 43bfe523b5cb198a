"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "  Leading and trailing  ",
    "ÉCOLE École école İ ß ẞ Σ",
    "no break em   　 space\x1c\x85 end",
    "日本語のテキスト。 🙂👩‍🔬 é \U0010ffff",
    "nul\x00byte and\r\ncarriage\rreturn\x7f",
    "it's 3.14, isn't it?!  <|endoftext|> <s></s> <unk> ...\n\n\nNext,word.\nAgain",
]


def frame(
    spark: SparkSession,
    docs: Iterable[tuple],
    columns: tuple[str, str] = ("doc_id", "text"),
) -> DataFrame:
    docs = list(docs)
    arrays = [
        pa.array([doc[i] for doc in docs], dtype)
        for i, dtype in enumerate([pa.int64(), pa.string()])
    ]
    return spark.createDataFrame(pa.table(arrays, names=columns)).repartition(3)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with operators' internal columns or need quoting. Each holds its own name."""
    return docs_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


CONFLICTING_COLUMNS = (
    "_result",
    "_KEY",
    "_salt",
    "_digest",
    "_found",
    "doc",
    "row",
    "digest",
    "line",
    "key",
    "node",
    "a.b c",
)


def assert_columns_preserved(row: dict) -> None:
    assert {name: row[name] for name in CONFLICTING_COLUMNS} == {
        name: name for name in CONFLICTING_COLUMNS
    }


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(Random(seed), count)).capitalize() + "."


def apply_random_edits(
    rng: Random, tokens: list[str], n_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of `tokens` with random substitutions, insertions and deletions."""
    edited = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), vocab_size)
    return edited
