import pytest

from grantline.session import setting

CHOSEN = "spark.sql.shuffle.partitions"
DEFAULTED = "spark.sql.broadcastTimeout"
UNKNOWN = "spark.grantline.made.up"


@pytest.mark.parametrize("name", [CHOSEN, DEFAULTED, UNKNOWN])
def test_setting_overrides_conf_and_restores_it_on_exit_or_error(spark, name):
    original_conf = spark.conf.getAll
    with setting(spark, {name: "7"}):
        assert spark.conf.get(name) == "7"
    assert spark.conf.getAll == original_conf
    with pytest.raises(OSError, match="outage"), setting(spark, {name: "7"}):
        raise OSError("made-up outage")
    assert spark.conf.getAll == original_conf
