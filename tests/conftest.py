import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.bank import write_bank_tables
from tests.checks import LARGE_SCALE_CONF, scalable_writes, session_settings
from tests.messy_bank import generate_messy_tables
from tillbook import build_session
from tillbook.plans.loading import load_bank_tables
from tillbook.skew import Fold
from tillbook.sources.schemas import TABLES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tillbook-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_bank(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_bank(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def bank(tmp_path: Path) -> Callable[..., str]:
    """Factory that writes the given tables, defaults the rest, and returns their directory."""
    return lambda **tables: write_bank_tables(tmp_path / "input", **tables)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "books")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF), scalable_writes():
        yield


@pytest.fixture
def fold_passes(monkeypatch: pytest.MonkeyPatch) -> list:
    """Record one item for each pass a fold makes over its hot-key slices."""
    passes, original_report = [], Fold._report
    monkeypatch.setattr(
        Fold, "_report", lambda *args: passes.append(1) or original_report(*args)
    )
    return passes


@pytest.fixture(scope="session")
def messy_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture(params=["generated", "messy", "messy and huge", "empty"])
def any_bank(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over each kind of bank dataset."""
    if "huge" in request.param:
        request.getfixturevalue("as_if_huge")
    dataset = {"generated": "medium"}.get(request.param, request.param.split()[0])
    return request.getfixturevalue(f"{dataset}_bank")


@pytest.fixture(scope="session")
def loaded_books(
    spark, messy_bank: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the directory of the loaded messy dataset, with its log partitioned by month."""
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    load_bank_tables(spark, messy_bank, output_dir)
    return output_dir
