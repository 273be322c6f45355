"""Tests that listing many uploaded files takes a bounded number of tasks, using synthetic CSV lines."""

from functools import partial

from tests.support import assert_rows
from wellcast.session import run_concurrently
from wellcast.sources import csv

DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_file_listing_tasks_do_not_exceed_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    original_parallelism = spark.conf.get(DISCOVERY_PARALLELISM_KEY)
    expected = [(f"{n}.csv", str(n)) for n in range(sc.defaultParallelism + 40)]
    for name, line in expected:
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}/part.txt").write_text(line)

    def read_upload(path):
        sc.setJobGroup("listing", "List an upload")
        return csv.read_lines(spark, path)

    for lines_df in run_concurrently(spark, [partial(read_upload, str(tmp_path))] * 3):
        assert_rows(lines_df.drop("position"), expected)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    n_tasks = [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    assert max(n_tasks) <= sc.defaultParallelism
    assert spark.conf.get(DISCOVERY_PARALLELISM_KEY) == original_parallelism
