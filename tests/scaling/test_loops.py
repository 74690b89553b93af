"""Scaling tests for lookup joins in iterative jobs."""

from playmart.operators.joins import repeated_lookups
from playmart.operators.sizing import fits_broadcast
from playmart.session import materialize


def test_repeated_lookups_do_not_collect_to_driver(spark, stages_of):
    keys_df = materialize(spark.range(100_000).toDF("key"))
    scores_df = materialize(keys_df.selectExpr("key", "xxhash64(key) AS score"))
    assert fits_broadcast(scores_df)
    with stages_of() as stages, repeated_lookups(keys_df, ["key"]) as join:
        assert materialize(join(scores_df)).count() == 100_000
    assert max(stage.resultSize() for stage in stages) < 400_000
