"""Where the tests find the table folders sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
