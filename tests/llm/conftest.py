from __future__ import annotations

from pathlib import Path

import pytest

from tauline.llm.pieces import PieceTokenizer


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def tokenizer(spark) -> PieceTokenizer:
    return PieceTokenizer(spark)
