"""Collect Spark stage metrics for a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of every stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
