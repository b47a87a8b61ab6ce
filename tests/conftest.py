"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import settings, write_avro
from tests.messy_shop import write_messy_shop
from tillbook.scaling import limits
from tillbook.session import build_session
from tillbook.sources.tables import ShopTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = build_session("tillbook-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def outgrown(spark: SparkSession) -> Iterator[None]:
    """Lower the limits so small inputs take the code paths for tables too large for an executor."""
    low_limits = {
        limits.MAX_GROUP_ROWS.setting: "7",
        limits.MAX_BROADCAST_ROWS.setting: "1",
        limits.MAX_BASKET_PRODUCTS.setting: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, low_limits):
        yield


@pytest.fixture(params=["small", "outgrown"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default and the lowered limits."""
    if request.param == "outgrown":
        request.getfixturevalue("outgrown")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("messy-shop")
    write_messy_shop(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def messy(spark: SparkSession, messy_dir: str) -> ShopTables:
    return ShopTables(spark, messy_dir)


@pytest.fixture(scope="session")
def exports(messy: ShopTables, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write Avro and text exports of the messy dataset and return their directory."""
    output_dir = tmp_path_factory.mktemp("exports")
    write_avro(messy.orders, output_dir / "orders")
    write_avro(messy.items, output_dir / "order_items")
    messy.orders_text.select("line").write.text(str(output_dir / "orders_text"))
    messy.products_text.write.text(str(output_dir / "products_text"))
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)
