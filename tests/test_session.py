from smogline.session import cluster_conf


def test_partitions_follow_input_size():
    small = cluster_conf(10 * 2**20, 8)
    big = cluster_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert big["spark.sql.adaptive.enabled"] == "true"
