"""Tests for the size of Arrow batches sent to Python workers, using synthetic documents."""

import pyarrow as pa

import corpus_pipeline
from playmart.tasks import BATCH_BYTES_SETTING


def test_pipeline_stage_limits_arrow_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_SETTING)
    docs_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) || id AS text"
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs_df, "")
    assert (
        max(
            row.bytes
            for row in masked_df.mapInArrow(get_batch_sizes, "bytes long").collect()
        )
        < 3 * 2**20
    )
