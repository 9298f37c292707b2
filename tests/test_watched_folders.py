"""Test streaming from a directory of many small files. All summaries are synthetic."""

import time

from tests.events import recorded_events
from tests.support import rows, write_files
from trafficlens.streaming import weekly

SUMMARY = "IP,hits,first_seen,last_seen\n192.0.2.1,1,2025-10-04 12:00:00,2025-10-04 12:01:00\n"


def test_stream_avoids_one_task_per_file_or_directory(spark, tmp_path):
    num_files = 40 + 8 * spark.sparkContext.defaultParallelism
    source_dir = write_files(
        tmp_path / "inbox",
        {f"{n}/ip_summary_20251004.csv": SUMMARY for n in range(num_files)},
    )
    with recorded_events(spark, tmp_path / "events") as events:
        weekly.start_weekly_flags(
            spark, source_dir, str(tmp_path / "job")
        ).awaitTermination()
    assert (
        max(
            event["Stage Info"]["Number of Tasks"]
            for event in events
            if "Stage Info" in event
        )
        < num_files
    )
    flags_df = weekly.read_weekly_flags(spark, str(tmp_path / "job"))
    assert rows(flags_df, "ip", "hits_week") == [("192.0.2.1", num_files)]


def test_session_config_is_restored_after_stream_terminates(spark, tmp_path):
    source_dir = write_files(tmp_path / "inbox", {"ip_summary_20251004.csv": SUMMARY})
    weekly.start_weekly_flags(
        spark, source_dir, str(tmp_path / "job")
    ).awaitTermination()
    config_key = "spark.sql.files.openCostInBytes"
    deadline = time.monotonic() + 30
    while spark.conf.get(config_key, None) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert spark.conf.get(config_key, None) is None
