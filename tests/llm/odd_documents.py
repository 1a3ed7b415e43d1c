"""Columns and texts of the documents that the corpus tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, kept int, found string"


def prose(seed: int, words: int) -> str:
    """Invented text for the test: words of random syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ra", "ti", "lo", "ne", "shu", "ko", "é"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))
