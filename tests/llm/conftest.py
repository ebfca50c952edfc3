"""Fixture for the provided corpus used in query tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(given_tables) -> Path:
    """Return the directory of corpus tables with 1,000 documents."""
    return given_tables / "sf0.01"
