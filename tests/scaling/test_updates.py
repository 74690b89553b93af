"""Scaling tests for the first incremental update of a synthetic star schema."""

from playmart.plans import etl, incremental
from tests import made_up


def test_first_update_scans_new_events_once(spark, warehouse):
    etl.stage(warehouse, made_up.history(spark, [made_up.event()], [made_up.song()]))
    matches_df = incremental._find_new_matches(
        warehouse, set(), etl.get_staged_load_ids(warehouse), etl.DEFAULT_BUILD_CONFIG
    )
    assert (
        matches_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 2
    )
    assert matches_df.count() == 1
