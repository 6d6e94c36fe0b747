"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from lanewatch.session import shared_root, work_dir


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    assert shared_root(spark) == shared_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/") + "/lanewatch/job-")
