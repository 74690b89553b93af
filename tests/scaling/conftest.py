import uuid
from contextlib import contextmanager

import pytest


@pytest.fixture
def stages_of(spark):
    """Return a context manager that yields a list and, on exit, fills it with metrics for the stages run inside it."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    @contextmanager
    def capture_stage_metrics():
        stages, job_group_id = [], uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            yield stages
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # Spark evicts skipped stages from the status store first, so some may be missing.
        stages += map(
            sc._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )

    return capture_stage_metrics
