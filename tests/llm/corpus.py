"""Synthetic test documents: random text and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score predicted key text_hash digest node other component component_id n_shingles kept shard slot size weight "
    "ids n_tokens item_id similarity part record tile rank count found draw _block _salt"
).split()


def generate_text(
    num_words: int, seed: int, syllables: str = "ba ko ri tu me sa lon dar fi we"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 + 34 = 46"),
    (5, "one"),
    (6, "Ünïcödé 文字 🙂 \x00 text\r\n"),
    (7, generate_text(60_000, 7)),
    (8, "x" * 200_000),
    (9, generate_text(30, 9)),
    (9, generate_text(30, 9)),
    (None, generate_text(30, 10)),
    (-(2**63), generate_text(30, 11)),
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given columns, plus placeholders for the remaining `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = {
        name: lit("clash") for name in CONFLICTING_COLUMNS if name not in columns
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
