"""Helper for collecting Spark stage metrics for a block of code."""

from contextlib import contextmanager

from py4j.protocol import Py4JJavaError


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the stages run by any thread during the ``with`` block."""
    sc, stages = spark._jsc.sc(), []
    first_job_id = sc.dagScheduler().nextJobId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stages.append(sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In a long session, Spark evicts skipped stages from the status store first, regardless of age.
            assert "No stage with id" in str(error)
