from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries, sql
from playmart.llm.vector_search import VerticalBlock, quantize, top_k
from playmart.operators.frames import create_local_df
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import add_conflicting_columns


def brute_force_top_k(rows, query_stride, k=5):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    neighbors = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in vectors if vec_id % query_stride == 0
    }.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), n)
            for n, candidate in vectors
            if n != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbors


def search(spark, rows, query_stride, **options):
    vectors_df = quantize(
        add_conflicting_columns(
            create_local_df(spark, rows, "vec_id long, embedding array<double>")
        )
    )
    return top_k(
        vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, **options
    )


@pytest.mark.parametrize("options", [{}, {"block_values": 800, "step": 3}])
def test_matches_brute_force_on_edge_cases_and_ties(spark, options):
    rng = random.Random(1)
    valid_rows = [
        (n, [rng.choice([-0.5, 0.0, 0.001, 0.25]) for _ in range(20)])
        for n in range(-60, 100)
    ]
    valid_rows += [(n, [0.25] * 20) for n in range(100, 180)]
    valid_rows += [
        (201, []),
        (204, [1.0]),
        (207, [1.0] * 33),
        (210, [5e6, 3.0]),
        (211, [5e6, -3.0]),
        valid_rows[0],
    ]
    invalid_rows = [
        (300, None),
        (303, [1.0, None]),
        (306, [math.nan]),
        (309, [-math.inf]),
        (312, [1e30]),
        (None, [9.0]),
    ]
    assert to_multiset(
        search(spark, valid_rows + invalid_rows, 3, **options)
    ) == to_multiset(brute_force_top_k(valid_rows, 3))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    assert to_multiset(search(spark, rows, 1)) == to_multiset(
        brute_force_top_k(rows, 1)
    )


def test_score_bounds_prune_most_candidates():
    matrix = np.random.default_rng(1).integers(-100, 100, (2000, 64))
    block = VerticalBlock(
        pa.table({"vec_id": np.arange(2000), "vector": list(matrix)}), 64, 8
    )
    candidate_ids, _ = block.contenders(
        block.stripes[:, :, 0], block.remains[:, 0], 0, 5
    )
    assert set(np.argsort(matrix @ matrix[0])[-6:-1]) <= set(candidate_ids)
    assert len(candidate_ids) < 200


def test_nearest_vectors_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir), sql.NEAREST_VECTORS, small_dir
    )
