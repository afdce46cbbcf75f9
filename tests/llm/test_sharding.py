"""Tests that shards are balanced, slots are contiguous, and few links cross shard boundaries."""

import random
import zlib

import pandas as pd
import pyarrow as pa
import pytest

from cellgauge.llm import queries
from cellgauge.llm.sharding import assign_shards, link_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_df


def make_links_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), other_id=pa.int64())


def assert_shards_balanced(assignments, num_shards, balance_by):
    by_shard = assignments.groupby("shard")
    assert assignments.shard.between(0, num_shards - 1).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard.slot)
    loads = (
        by_shard.size() if balance_by == "rows" else by_shard["size"].sum()
    ).reindex(range(num_shards), fill_value=0)
    if balance_by == "rows":
        assert loads.max() - loads.min() <= 1
    else:
        assert (loads - loads.mean()).abs().max() <= assignments["size"].max()


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(801)
        for _ in range(5)
    ]
    docs_df = make_documents_df(spark, ((node, "text") for node in range(801)))
    assignments = assign_shards(
        docs_df, make_links_df(spark, edges), 4, "rows", most_sweeps=5
    ).toPandas()
    assert_shards_balanced(assignments, 4, "rows")
    shard_by_id = dict(zip(assignments.doc_id, assignments.shard))
    # Random assignment would cut about 75% of the edges.
    assert sum(
        shard_by_id[src] != shard_by_id.get(dst, shard_by_id[src]) for src, dst in edges
    ) < 0.2 * len(edges)


def test_splits_only_groups_larger_than_a_shard(spark):
    docs_df = make_documents_df(
        spark,
        (
            (n, "copied" if n % 3 == 0 else f"text {n // 3 if n < 600 else n}")
            for n in range(3000)
        ),
    )
    assignments = assign_shards(docs_df, link_exact_duplicates(docs_df), 8).toPandas()
    assert_shards_balanced(assignments, 8, "bytes")
    shards_by_checksum = assignments.groupby("text_crc32").shard
    assert (shards_by_checksum.nunique() > 1).sum() == 1
    assert shards_by_checksum.value_counts().max() > 350


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_handles_edge_case_rows_and_links(spark, law):
    links_df = make_links_df(
        spark, [(1, 2), (2, 1), (1, 2), (5, 5), (5, None), (5, 404), (7, 9)]
    )
    assignments_df = assign_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), links_df, 16, law, most_sweeps=1
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert_shards_balanced(assignments_df.toPandas(), 16, law)


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            make_documents_df(spark, []),
            link_exact_duplicates(make_documents_df(spark, [])),
            shards=1,
        ).count()
        == 0
    )


def test_balances_sample_documents_and_colocates_duplicates(spark, sample):
    documents = pd.read_parquet(f"{sample}/documents.parquet")
    assignments = (
        queries.document_shards(spark, sample)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert_shards_balanced(assignments, 16, "bytes")
    assert (
        len(assignments) == len(documents)
        and (assignments.groupby("text").shard.nunique() == 1).all()
    )
