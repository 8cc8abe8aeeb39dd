"""Test that results stay exact when shuffle output is lost after some tasks have already consumed it.

This simulates executor loss, which would drop or duplicate rows if a salt, a sort block or a surrogate key
were not deterministic on recomputation.
"""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.comparison import assert_matches_expected_sql
from tillmart.catalog import all_queries


def run_with_shuffle_loss(spark, job) -> int:
    """Run ``job``, dropping all shuffle output once midway through each wide stage. Return the stage retry count."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    affected_stage_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.005).not_done:
            for stage in map(
                status_tracker.getStageInfo,
                set(status_tracker.getActiveStageIds()) - affected_stage_ids,
            ):
                if (
                    stage
                    and 0
                    < stage.numCompletedTasks
                    < stage.numTasks - stage.numActiveTasks
                ):
                    affected_stage_ids.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
        future.result()
    return sum(
        stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, affected_stage_ids)
        if stage
    )


@pytest.mark.parametrize("name", ["fact_payments", "global_ntile", "rfm_snapshot"])
def test_query_recovers_from_shuffle_output_loss(
    spark, configure, like_a_cluster, medium_dir, name
):
    configure(
        {"spark.sql.shuffle.partitions": 6 * spark.sparkContext.defaultParallelism}
    )
    query = all_queries()[name]
    assert run_with_shuffle_loss(
        spark,
        lambda: assert_matches_expected_sql(query(spark, medium_dir), name, medium_dir),
    )
