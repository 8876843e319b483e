"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.runtime import create_small_df

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "id digest size count copies cell block token rank hash line lines run text_hash root label "
    "order task before stripe scope vector a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    letters = (
        rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 7)) for _ in range(count)
    )
    return list(map("".join, letters))


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), components[node]) for node in neighbours}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            if name in sql:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
