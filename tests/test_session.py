"""Recommended session settings scale with the input and the cluster."""

from __future__ import annotations

from playmart.session import MB, recommended_settings


def test_partitions_follow_input_size_and_cores():
    small = recommended_settings(10 * MB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = recommended_settings(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * MB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.autoBroadcastJoinThreshold"]) == 64 * MB
