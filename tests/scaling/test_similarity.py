"""Scaling tests for item similarity on synthetic baskets."""

import random

from playmart.operators.frames import create_local_df
from playmart.operators.similarity import find_most_similar


def test_pairs_with_single_cooccurrence_are_not_shuffled(spark, stages_of):
    basket_items = [
        (f"item {item}", n)
        for n in range(150)
        for item in random.Random(n).sample(range(2000), 40)
    ]
    with stages_of() as stages:
        assert (
            find_most_similar(
                create_local_df(spark, basket_items, "item string, basket int"), limit=5
            ).count()
            > 0
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * len(basket_items)
