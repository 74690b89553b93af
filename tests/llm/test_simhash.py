from __future__ import annotations

import random
import re

import pytest
import xxhash

from playmart.llm import queries, simhash
from playmart.operators.frames import create_local_df
from playmart.session import scratch_folder
from tests.comparing import to_multiset, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    clusters = components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    return [
        (
            doc_id,
            doc_fingerprint,
            min(
                (
                    n
                    for n, value in doc_fingerprints
                    if n is not None and value in clusters[doc_fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, doc_fingerprint in doc_fingerprints
    ]


def perturb_text(seed, text):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_edge_cases_and_near_duplicates_match_brute_force(spark, no_broadcast):
    near_duplicates = [
        perturb_text(seed, generate_text(seed % 3, 150)) for seed in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "É",
        "é",
        generate_text(5, 40_000),
        *near_duplicates,
    ]
    rows = [
        *enumerate(texts),
        (None, near_duplicates[0]),
        (None, "alone"),
        (500, "twice"),
        (500, "twice"),
    ]
    actual = to_tuples(simhash.near_duplicate_groups(documents(spark, rows)))
    assert to_multiset(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual]
    ) == to_multiset(brute_force_clusters(rows))


def test_splitting_hot_buckets_preserves_components_without_quadratic_edges(spark):
    rng = random.Random(3)
    fingerprints = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(700)
    }
    with scratch_folder(spark, "test") as scratch_dir:
        edges = to_tuples(
            simhash._build_edges(
                create_local_df(spark, zip(fingerprints), "fingerprint long"),
                4,
                230,
                scratch_dir,
            )
        )
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 10


def test_drop_near_duplicates_keeps_one_document_per_group_and_all_columns(spark):
    text = generate_text(1, 3000)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, perturb_text(1, text)),
            (4, text),
            (5, generate_text(2, 50)),
            (None, text),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(2,), (5,), (None,)]
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_bucket_limit_too_small_to_split(spark):
    with pytest.raises(ValueError, match="bucket_limit"):
        simhash.near_duplicate_groups(documents(spark, []), bucket_limit=15)


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected]
    )
