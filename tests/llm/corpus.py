"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "result id key size score spans ids piece pieces start length digest label kept rejected measured "
    "changed listed trusted original class_id chunk cell group distance rank number position odd.name"
).split()


def prose(seed: int, words: int = 60, letters: str = "aeionrst") -> str:
    """Generate a text of random words from the alphabet ``letters``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name the operators use, to test for column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def read_sample_column(
    table_name: str, column: str, scale_factor: str = "sf0.001"
) -> list:
    """Read one column of a sample table into a list."""
    return pyarrow.parquet.read_table(f"{data_dir(scale_factor)}/{table_name}.parquet")[
        column
    ].to_pylist()


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short random texts from fragments that tokenizers treat specially."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "a",
        "the",
        "ing",
        "'s",
        "'",
        ".",
        "<",
        "<|endoftext|>",
        "1",
        "23",
    ]
    fragments += [
        "é",
        "한",
        "😀",
        "\xa0",
        "\x85",
        "\0",
        "\x1c",
        "\N{EM SPACE}",
        "\N{REPLACEMENT CHARACTER}",
        "▁",
        "==",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]
