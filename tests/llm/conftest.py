import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")
