"""Fixture for the larger sample dataset, used by tests that need enough held-out rows."""

import os

import pytest


@pytest.fixture(scope="session")
def large_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
