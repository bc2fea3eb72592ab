"""Fixtures for the corpus tests."""

import base64
from pathlib import Path

import pytest
import tiktoken

from roadflow.llm.bpe import SPLIT_PATTERN
from roadflow.llm.queries import default_rank_path


@pytest.fixture
def set_limit(spark):
    """Yield a function that overrides one of the library's limits for the duration of the test."""
    overridden_settings = []

    def override_limit(limit, value: int) -> None:
        overridden_settings.append(limit.setting)
        spark.conf.set(limit.setting, value)

    yield override_limit
    for setting in overridden_settings:
        spark.conf.unset(setting)


@pytest.fixture(scope="session")
def rank_path() -> str:
    return default_rank_path()


@pytest.fixture(scope="session")
def plain_encoding(rank_path) -> tiktoken.Encoding:
    """Return a reference tiktoken encoder for tokenizing whole texts."""
    lines = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
