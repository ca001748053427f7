"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

from hydrocast import jobs
from tests.compare import assert_same_bag


def test_bin_average_is_independent_of_partition_count(spark, data_dir):
    base = f"{data_dir}/odd"
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        few = jobs.bin_average(spark, base).toPandas()
        spark.conf.set(key, "13")
        many = jobs.bin_average(spark, base)
        assert len(few) > 0
        assert_same_bag(many, few, rel=1e-12)
    finally:
        spark.conf.set(key, before)
