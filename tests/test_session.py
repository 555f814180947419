from keepwell.session import cluster_conf


def test_cluster_conf_scales_partitions():
    small = cluster_conf(10 * 1024**2, executor_cores=4, executors=10)
    big = cluster_conf(100 * 1024**4, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.enabled"] == "true"
