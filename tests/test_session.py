"""Where jobs put their output: under the shared folder the session names."""

from __future__ import annotations

import os

from adlake.session import path_exists, recommended_settings, shared_dir, work_dir


def test_work_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    a, b = work_dir(spark, "import"), work_dir(spark, "import")
    assert shared_dir(spark) == base
    assert a != b and a.startswith(os.path.join(base, "adlake", "import-"))
    assert not path_exists(spark, a)


def test_recommended_settings_enable_adaptive_skew_handling():
    settings = recommended_settings(16)
    assert settings["spark.sql.shuffle.partitions"] == "16"
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
