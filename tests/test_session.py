import os

from pagewright.session import checkpoint_dir, scratch_path


def test_checkpoint_folder_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = checkpoint_dir(spark)
    if configured:
        assert base == configured
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = scratch_path(spark, "table"), scratch_path(spark, "table")
    assert first.startswith(base.rstrip("/") + os.sep) and first != second
    assert not os.path.exists(first)
