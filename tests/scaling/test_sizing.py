from pyspark.sql import functions as F

from playmart.operators.sizing import repartition_by_keys


def test_rows_exploded_from_small_input_span_multiple_partitions(spark):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(1000))).alias("key")
    )
    partition_sizes = dict(
        repartition_by_keys(exploded_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_sizes) > 1
    assert sum(partition_sizes.values()) == 1000
