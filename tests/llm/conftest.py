"""Shared pytest configuration for the training-data operator tests."""

import pytest

from crawlframe.operators import skew

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(autouse=True)
def split_small_hot_keys(monkeypatch):
    """Lower the hot-key threshold so duplicate groups in small corpora exercise skew handling."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
