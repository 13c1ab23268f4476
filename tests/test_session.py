"""The shared folder for checkpoints and intermediate output."""

from millwright.session import checkpoint_root, fresh_folder, join_path, local_path


def test_checkpoint_root_is_the_session_folder(spark):
    root = checkpoint_root(spark)
    assert root == local_path(spark.sparkContext.getCheckpointDir())
    first, second = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert first != second and first.startswith(root)


def test_paths():
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("hdfs://nn/a") == "hdfs://nn/a"
    assert join_path("gs://b/c", "d", "e") == "gs://b/c/d/e"
    assert join_path("/tmp", "d") == "/tmp/d"
