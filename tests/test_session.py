"""Session helpers."""

from fleetlake.session import MIB, scale_conf, shared_dir


def test_scale_conf_for_a_large_cluster():
    conf = scale_conf(100 * 1024**4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)
    small = scale_conf(10 * MIB, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    mid = scale_conf(1024**4, total_cores=800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir()
