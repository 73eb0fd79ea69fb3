"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row bucket page pages slot count words lines line_hash document site position start size
    component digest kept score lang_pred best address host path rule verdict ids turns a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  we'll\n\n they'RE !'s ''ve 12 3.5\u00a0x\u3000\u3000y \x1c\x85z  ",
    "İstanbul ÉTÉ Kelvin \u212a 日本語のテキスト 😀😀 e\u0301 \x00",
    "<|endoftext|> | | <|im_end|>",
    "a" * 5000,
    " " * 5000 + "x",
]


def generate_prose(seed: int, num_words: int = 100) -> str:
    """Generate lines of random words mixed with stop words, so they pass the quality filters."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "and", "of"])
            if n % 4 == 0
            else "".join(rng.choices("aeinrst", k=6))
        )
        for n in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, num_words, 20)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 120_000)]))
    return [
        *rows,
        (50, generate_prose(1)),
        (50, generate_prose(1)),
        (51, generate_prose(2)),
        (51, generate_prose(3)),
        (None, generate_prose(4)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMNS` as maps, which can be neither sorted nor grouped."""
    value = create_map(lit("x"), lit(1))
    return df.withColumns(
        {name: value for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text`, extra and conflicting columns."""
    docs_df = make_df(spark, f"doc_id long, text string{extra_ddl}", rows)
    return with_conflicting_columns(docs_df.repartition(3))


def provided(folder: str, table: str = "documents") -> list[dict]:
    """Read a table from the test data folder as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
