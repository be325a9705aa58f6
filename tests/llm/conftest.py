from __future__ import annotations

import os
from pathlib import Path

import pytest

from tarnflow.llm.encoding import Encoding
from tarnflow.llm.lookups import BROADCAST_ENTRIES_SETTING
from tarnflow.llm.runs import END_ID, TRAINING_TOKENIZER
from tarnflow.session import tuned
from tarnflow.storage import Location


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encoding(tokenizer_dir) -> Encoding:
    return Encoding.from_file(tokenizer_dir / TRAINING_TOKENIZER, END_ID)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "work"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable lookup broadcasts to exercise the joins used for a large corpus."""
    with tuned(spark, {BROADCAST_ENTRIES_SETTING: "-1"}):
        yield
