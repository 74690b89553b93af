"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import create_local_df

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "start end found spans kept ids known rare word fingerprint component_id mask vector score rank language part "
    "file row digest anchor seen since content secrets host path rule node verdict shard length _metadata"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's 12345 o'clock!!  Two  spaces\n\n\ttab \r\n end ",
    "Ünïcödé é 日本語のテキスト。🙂🙂 ΟΔΟΣ İı \x00\x1c\x85\xa0 　 <|endoftext|>",
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows, with `CONFLICTING_COLUMNS` added."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra te vo pi du"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )
    return " ".join(words)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
