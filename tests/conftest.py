import os
from collections import Counter
from pathlib import Path

import pytest

from grantline.session import build_session
from grantline.sources.folders import Folder
from tests.support import made_up
from tests.support.tables import Tables

# Comma-separated datasets to test against: any subdirectory of TEST_DATA_DIR, "made_up" or "empty".
DATA_SETS = os.environ.get("TEST_DATA_SETS", "made_up,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Disable the JVM's optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folders():
    """Root directory of the sample datasets. Dependent tests are skipped unless TEST_DATA_DIR is set."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample(sample_folders):
    """Sample tables with a realistic data distribution, large enough for model training."""
    return Tables(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small synthetic tables that cover edge cases."""
    return Tables.write(
        tmp_path_factory.mktemp("made_up"), **made_up.generate_all_tables()
    )


@pytest.fixture(scope="session", params=DATA_SETS)
def data(request, tmp_path_factory):
    if request.param == "made_up":
        return request.getfixturevalue("odd")
    if request.param == "empty":
        return Tables.write(tmp_path_factory.mktemp("empty"))
    return Tables(request.getfixturevalue("sample_folders") / request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def work_of(spark):
    """Return a helper that runs a function and collects the input and shuffle metrics of its Spark stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def collect_metrics(action) -> Counter:
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        metrics = Counter()
        for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
            metrics.update(bytes_shuffled=stage.shuffleWriteBytes())
        return metrics

    return collect_metrics


@pytest.fixture
def configure(spark):
    """Return a helper that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
