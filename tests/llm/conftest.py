"""Rows that the corpus tests build; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
sys.path.insert(0, ROOT)
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    own = random.Random(seed)
    return " ".join("".join(own.choices(SYLLABLES, k=own.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None, str]]:
    """Null, empty, blank, very long and repeated texts, with a column whose name operators use themselves."""
    long = prose(1, 30_000)
    return [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \n\t ", "x"),
        (4, long, "x"),
        (5, long, "x"),
        (6, prose(2, 60), "x"),
        (6, prose(2, 60), "x"),
        (None, prose(3, 40), "x"),
        (7, "é 日本 😀 " + prose(4, 30), "x"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id long, text string, block string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, block string")
