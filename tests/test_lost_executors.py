"""Test that results stay correct when shuffle output is lost mid-job and must be recomputed."""

import threading
from contextlib import contextmanager

import pytest

from hirelake.catalog import all_queries
from hirelake.sqltext import load_sql
from tests.compare import assert_same_table, run_sql


@contextmanager
def losing_shuffle_output(spark, times=8, every_seconds=0.7):
    """Simulate executor loss by periodically unregistering all shuffle map output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    ["ranked_vacancies", "salary_history", "saved_keyword_searches", "vacancy_append"],
)
def test_salted_and_partitioned_jobs_are_correct_after_recomputation(
    at_scale, awkward_dir, name
):
    with losing_shuffle_output(at_scale):
        result = all_queries()[name](at_scale, awkward_dir).toArrow()
    assert_same_table(result, run_sql(load_sql(name), awkward_dir))
