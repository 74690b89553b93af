from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.llm import queries, sql
from playmart.llm.exact_dedup import DedupStream, drop_exact_duplicates
from playmart.storage import HadoopPath
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import documents, generate_text, uses_python_udf


def write_documents(spark, base_dir, rows):
    documents(spark, rows).write.mode("append").parquet(str(base_dir / "the docs"))
    return str(base_dir / "the docs")


def collect_dedup_results(stream):
    return to_multiset(
        stream.groups().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_resumed_stream_ingests_backdated_files(spark, tmp_path):
    source_dir = write_documents(spark, tmp_path, [(1, "a")])
    state_dir = str(tmp_path / "state")
    DedupStream(spark, source_dir, state_dir).catch_up()
    existing_files = set(Path(source_dir).iterdir())
    write_documents(spark, tmp_path, [(2, "a"), (3, "b")])
    for file in set(Path(source_dir).iterdir()) - existing_files:
        os.utime(file, (1, 1))
    resumed_stream = DedupStream(spark, source_dir, state_dir).catch_up()
    assert collect_dedup_results(resumed_stream) == to_multiset(
        [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    )


def test_deduplicates_edge_case_rows(spark, tmp_path, no_broadcast):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (6, long_text),
        (7, long_text),
        (None, "a"),
    ]
    stream = DedupStream(
        spark, write_documents(spark, tmp_path, [*rows, (8, "twice"), (8, "twice")])
    ).catch_up()
    assert not uses_python_udf(stream.groups())
    duplicate_pairs = [(1, 2), (None, 3), (6, 7), (8, 8)]
    expected = [
        row
        for drop_id, keep_id in duplicate_pairs
        for row in [(drop_id, keep_id, 2, False), (keep_id, keep_id, 2, True)]
    ]
    assert collect_dedup_results(stream) == to_multiset(
        [*expected, (4, 4, 1, True), (5, 5, 1, True)]
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    source_dir = write_documents(
        spark, tmp_path, enumerate(["a", "b", "a", "b", "", "c"])
    )
    stream = DedupStream(
        spark, source_dir, digest=lambda content: F.substring(content, 1, 0)
    ).catch_up()
    expected = [
        (0, 2, 2, False),
        (1, 3, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert collect_dedup_results(stream) == to_multiset(expected)


def test_state_survives_failure_and_stores_locators_instead_of_text(
    spark, tmp_path, monkeypatch
):
    source_dir = write_documents(spark, tmp_path, [(5, "a"), (6, "b")])
    state_dir = str(tmp_path / "dedup")
    DedupStream(spark, source_dir, state_dir).catch_up()
    write_documents(spark, tmp_path, [(1, "a"), (9, "b"), (2, "c")])
    original_move_to = HadoopPath.move_to

    def move_then_fail(path, target):
        original_move_to(path, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopPath, "move_to", move_then_fail)
        DedupStream(spark, source_dir, state_dir).catch_up()
    stream = DedupStream(spark, source_dir, state_dir).catch_up()

    expected = [
        (1, 5, 2, False),
        (5, 5, 2, True),
        (6, 9, 2, False),
        (9, 9, 2, True),
        (2, 2, 1, True),
    ]
    assert collect_dedup_results(stream) == to_multiset(expected)
    anchors_df = stream.ledger().selectExpr("doc_id", "anchor.doc_id AS anchor_id")
    assert to_multiset(anchors_df) == to_multiset(
        [(5, 5), (1, 5), (6, 6), (9, 6), (2, 2)]
    )
    state_df = spark.read.format("statestore").load(stream.checkpoint).select("value.*")
    assert sorted((row[0].doc_id, row[1]) for row in state_df.collect()) == [
        (2, 1),
        (5, 2),
        (6, 2),
    ]
    assert state_df.schema[0].dataType.names == ["since", "doc_id", "file", "row"]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (3, "b"),
            *((n, str(n)) for n in range(10, 400)),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("doc_id > 1").distinct()
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicates_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, small_dir), sql.EXACT_DUPLICATES, small_dir
    )
