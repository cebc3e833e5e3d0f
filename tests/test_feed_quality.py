"""Test that the quality report's aggregation parallelism scales with feed size."""

from demandkit.plans.quality import feed_quality_report
from demandkit.session import TASK_BYTES_SETTING, task_count
from demandkit.sources.tables import SALES
from tests.support import add_row_ids, write_tables


def test_key_aggregation_task_count_scales_with_input_size(spark, tmp_path):
    sales = add_row_ids(
        (f"sku {i % 500}", 202401, float(i // 900)) for i in range(1000)
    )
    folder = write_tables(tmp_path, weekly_sales=sales)
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "500")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", folder)
    try:
        report = feed_quality_report(session, folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(folder))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert (
        max(stage.numTasks for stage in stages)
        >= task_count(SALES.read(session, folder))
        > 8
    )
    assert len(report) == 3 and ("sales", 1000, 0, 500, 0, 0, 400, 100) in report
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
