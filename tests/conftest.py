from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from emberwatch.plans import sizes
from emberwatch.session import get_session

# Tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone. This zone has a DST transition within the sample data.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def compile_only_for_samples(request: pytest.FixtureRequest) -> None:
    """Enable codegen only for tests that use the sample data. For a few rows, interpreting the plan is faster."""
    if "spark" in request.fixturenames:
        conf = request.getfixturevalue("spark").conf
        use_codegen = "data_root" in request.fixturenames
        conf.set("spark.sql.codegen.wholeStage", use_codegen)
        conf.set(
            "spark.sql.codegen.factoryMode", "FALLBACK" if use_codegen else "NO_CODEGEN"
        )


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def tiny_chunks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the hot-key code paths."""
    monkeypatch.setattr(sizes, "CHUNK_ROWS", 7)
    monkeypatch.setattr(sizes, "ARRAY_VALUES", 12)
    monkeypatch.setattr(sizes, "TILE_METRICS", 2)
    monkeypatch.setattr(sizes, "SEARCH_SOURCES", 3)


@pytest.fixture
def two_partitions(spark: SparkSession) -> Iterator[None]:
    """Use two shuffle partitions, since streaming queries write files for every partition of every micro-batch."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
