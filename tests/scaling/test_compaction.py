"""Tests for file compaction and the row diff that validates it, using synthetic events."""

import pytest

from playmart.model import EVENTS_STAGING
from playmart.operators.changes import count_differing_rows
from playmart.operators.frames import create_local_df
from playmart.plans import upkeep
from tests import made_up


def test_compaction_avoids_full_shuffle(spark, warehouse, stages_of):
    for load_index in range(2):
        events = [
            made_up.event(userid=str(n % 50), ts=2 * n + load_index)
            for n in range(20_000)
        ]
        warehouse.append(
            EVENTS_STAGING,
            made_up.make_dataframe(spark, "app_events", events).coalesce(1),
        )
    with stages_of() as stages:
        report = (
            upkeep.compact(warehouse).filter("table_name = 'events_staging'").first()
        )
    assert (
        report.rows_after,
        report.changed_rows,
        report.files_before,
        report.files_after,
    ) == (40_000, 0, 16, 8)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 40_000


@pytest.mark.parametrize(
    ("after", "changed"),
    [
        ([("b", "c"), ("a", None), ("a", None)], 0),
        ([("b", "c"), ("a", None), (None, "a")], 2),
        ([("b", "c"), ("b", "c"), ("a", None)], 2),
        ([("bc", ""), ("a", None), ("a", "")], 4),
        ([("b", "c")], 2),
    ],
)
def test_row_diff_counts_changes_in_nulls_duplicates_and_column_boundaries(
    spark, after, changed
):
    versions = ([("a", None), ("a", None), ("b", "c")], after)
    assert (
        count_differing_rows(
            *(
                create_local_df(spark, rows, "one string, other string")
                for rows in versions
            )
        )
        == changed
    )
