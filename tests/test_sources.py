"""File readers: CSV with spreadsheet quirks, and text files read in several splits."""

from __future__ import annotations

import os


def test_cluster_settings_scale_with_input():
    from relnorm.session import PARTITION_BYTES, cluster_conf

    small = cluster_conf(10 * 1024 * 1024, 8)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
