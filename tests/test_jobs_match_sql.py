"""Tests that each batch job with reference SQL matches its results and avoids unscalable physical operators."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.plans import get_all_jobs, load_equivalent_sql
from tests.comparison import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job
    for name, job in get_all_jobs().items()
    if load_equivalent_sql(name) and not name.startswith("stream_")
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def plans(spark):
    """Capture the physical plan of every DataFrame a job checkpoints, writes or returns, keyed by job name."""
    job_plans = defaultdict(list)
    df_class = type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            job_plans[spark.sparkContext.getLocalProperty("job")].append(
                df._jdf.queryExecution().executedPlan().toString()
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
        patch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        yield job_plans


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir, plans):
    """Yield a result future per selected job. Jobs run concurrently because each uses one core on tables this small."""

    def run_job(name):
        spark.sparkContext.setLocalProperty("job", name)
        return JOBS_WITH_REFERENCE_SQL[name](spark, awkward_dir).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, plans, awkward_dir, name):
    assert_same_rows(
        runs[name].result(), run_sql(load_equivalent_sql(name), awkward_dir)
    )
    assert plans[name] and not [
        op for op in UNSCALABLE_OPERATORS for plan in plans[name] if op in plan
    ]
