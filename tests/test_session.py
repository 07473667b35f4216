"""Test that jobs restore the original Spark session configuration."""

from contextlib import ExitStack

from tillhouse.session import session_settings


def test_overlapping_jobs_keep_active_override_and_restore_config(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with ExitStack() as first_job:
        first_job.enter_context(session_settings(spark, {conf_key: "7"}))
        with session_settings(spark, {conf_key: "9"}):
            first_job.close()
            assert spark.conf.get(conf_key, None) == "9"
    assert spark.conf.get(conf_key, None) is None
