from chainstar.session import cluster_settings


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 << 30, executor_cores=4, executors=2)
    big = cluster_settings(100 * 10**12, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 41
    assert int(big["spark.sql.shuffle.partitions"]) > 300_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    tiny = cluster_settings(1 << 20, executor_cores=8, executors=10)
    assert int(tiny["spark.sql.shuffle.partitions"]) == 160
