"""Jobs in a session that leaves the number of shuffle partitions at its default."""

import pytest

from offerlens.storage import partition_count

SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture()
def unset(spark):
    """The session without the setting, which is put back afterwards."""
    before = spark.conf.get(SETTING)
    spark.conf.unset(SETTING)
    yield spark
    spark.conf.set(SETTING, before)


def test_partition_count_without_a_setting(unset):
    assert partition_count(unset) == int(unset.conf.get(SETTING))
