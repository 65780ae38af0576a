from pathlib import Path

import pytest

from tests.llm.corpus import stored


@pytest.fixture(scope="session")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def texts(tables: str) -> dict[int, str]:
    return stored(tables, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def quality(tables: str) -> dict[int, int]:
    return stored(tables, "labels", "doc_id", "quality")
