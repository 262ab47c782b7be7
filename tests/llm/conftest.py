"""Rows for the text-corpus tests; all texts are made up for them."""

from __future__ import annotations

import random

import pytest


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): prose from invented words with copies, near copies, shared passages and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choice(["ta", "ri", "no", "shé", "lo", "ke", "Mu", "é"]) for _ in range(draw.randrange(1, 5))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = prose(60), prose(120).split(" ")
    texts = [prose(draw.randrange(5, 200)) for _ in range(40)]
    texts += [f"{prose(30)} {shared} {prose(20)}" for _ in range(6)]
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randrange(0, 8)):
            near[draw.randrange(len(near))] = draw.choice(words)
        texts.append(" ".join(near))
    texts += [texts[0]] * 3 + ["", " \n\t ", "one two", "ONE two", "a" * 900, "ab\n" * 300, prose(9000), "x😀y \x85\x1c 12½ don't"]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    return [*rows, (900, None), (None, texts[1]), (None, None), (3, texts[3]), (5, "another text under a used id")]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
