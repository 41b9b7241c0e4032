"""Where the test tables live: ``TEST_DATA_DIR`` holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return f"{DATA_DIR.rstrip('/')}/{name}"
