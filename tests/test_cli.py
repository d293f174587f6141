import os

from oracle import data_dir
from visitcast.__main__ import main
from visitcast.plans import tuning
from visitcast.plans import warehouse as WH
from visitcast.sources.tables import Warehouse


def test_cli_seed_then_refresh(spark, scratch):
    main(["seed", "--source", data_dir("sf0.001"), "--warehouse", scratch])
    main(["refresh", "--warehouse", scratch])
    assert WH.read_by_city_total(Warehouse(spark, scratch)).count() > 0


def test_recommended_conf_scales_with_input():
    small = tuning.recommended_conf(10 * 1024 ** 2)
    big = tuning.recommended_conf(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // tuning.TARGET_PARTITION_BYTES
    assert os.path.isdir(data_dir("sf0.001"))
