from ordercraft.session import checkpoint_dir, work_dir


def test_work_dir_lives_under_the_session_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    # The configured folder itself, above the one Spark makes for each application.
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:").startswith(base.removeprefix("file:"))
    a, b = work_dir(spark, "job", "/data/x"), work_dir(spark, "job", "/data/y")
    assert a.startswith(base.rstrip("/") + "/ordercraft/job/") and a != b
    assert work_dir(spark, "job", "/data/x") == a
