"""Made-up documents for the corpus operators, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, words string, component_id long"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(id, text) rows: copies, near copies, shared passages, repeats, nulls and a very long text."""
    draw = random.Random(7)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "né", "ra", "ß") for b in ("", "to", "rin", "da.", "ve", "X")]

    def prose(n: int) -> list[str]:
        return [draw.choice(vocabulary) + str(draw.randrange(30)) for _ in range(n)]

    passage = prose(70)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        words = prose(draw.choice([3, 12, 49, 50, 51, 130, 260]))
        if i % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage
        if i % 7 == 0:
            words = words + words
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words)))
    base = prose(200)
    for i in range(60, 72):
        near = list(base)
        for _ in range(draw.randrange(1, 12)):
            near[draw.randrange(200)] = "changed"
        rows.append((i, " ".join(near)))
    rows += [(i, rows[4][1]) for i in (80, 81, 82)]
    rows += [(90, None), (91, ""), (92, " \n "), (93, "one"), (94, "one"), (95, "\x1cnot\x1ca space"), (None, rows[8][1])]
    rows.append((99, " ".join(prose(30_000))))
    rows.append(rows[0])
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The rows as a table with further columns, whose names some operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
