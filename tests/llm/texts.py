"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone Harbour, light. walks slowly über près çà señor 42 isn't ##".split()

ODD_TEXTS = [None, "", " ", "\n\n", "one", "One", "a  b\t\nc ", "  lead", "tail \n", "x" * 5000, "ab" * 3000, "日本語 テキスト", "½ ² Ⅷ", "don't  'll", "é   x", "🙂🙂 ok"]


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and repeated ids."""
    rows = [(i, text, "en", "a", None) for i, text in enumerate(ODD_TEXTS)]
    return [*rows, rows[4], (4, "another text", None, None, 3), (None, "no id", "en", "b", 5), (None, None, None, None, None)]


def random_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
