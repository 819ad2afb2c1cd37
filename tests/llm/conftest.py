"""Small made-up texts shared by the tests of the text operators, and the session of the other tests."""

from __future__ import annotations

import random

import pytest

from tests.conftest import scratch_dir, spark

WORDS = [a + b for a in "ba ke li mo nu ra si to ve zu".split() for b in "lan mer dor tis pek vun rol".split()]


def prose(seed: int, words: int) -> str:
    """Invented prose: sentences of random made-up words."""
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        part = [rng.choice(WORDS) for _ in range(min(rng.randint(4, 12), words - len(out)))]
        part[0], part[-1] = part[0].capitalize(), part[-1] + "."
        out += part
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, non-Latin and very long texts, with repeats."""
    return [None, "", " \n\t ", "word", "word", "日本語 テキスト 🙂 é", "a" * 50_000, prose(1, 30_000), prose(2, 3), prose(2, 3)]
