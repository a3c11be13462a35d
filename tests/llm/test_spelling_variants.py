"""Spelling groups against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderpulse.llm.spelling_variants import LONGEST, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i + 1 :] == b[i:])


def plain_groups(texts: list[str | None], min_letters: int, min_count: int, ratio: int) -> list[tuple]:
    words: Counter[str] = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.update(re.findall("[a-zÀ-ÿ]+", lowered))
    words = {w: n for w, n in words.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= ratio * words[w]}
    found = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        found.append((w, n, len(near[w]), form.get(w), words.get(form.get(w)), root))
    return sorted(found)


def groups(spark, texts: list[str | None], **options) -> list[tuple]:
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = group_variants(documents, **options).select("word", "n", "n_near", "form", "form_n", "root")
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words over few letters, so that many are near, with long ones and odd texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aabÉéß", k=draw.randint(1, 7))) for _ in range(150)]
    long = "".join(draw.choices("abc", k=LONGEST))
    words += [long, long[1:], long + "c", long + "b", long + "bc", long[:9] + "z" + long[10:], "a" * 3000, "a" * 3001, "b" + "a" * 3000]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    return [*texts, None, "", " \n", "Ab-aB,AB", " ".join(words) * 2, texts[0], texts[0], ("aabab " * 300_000).strip()]


def test_groups_equal_a_plain_comparison(spark, texts):
    for options in ({"min_letters": 2, "min_count": 1, "ratio": 2}, {"min_letters": 4, "min_count": 3, "ratio": 5}):
        assert groups(spark, texts, **options) == plain_groups(texts, **options)


def test_chains_lead_to_the_last_form(spark):
    counts = {"aaaaaa": 64, "aaaaab": 16, "aaaabb": 4, "aaabbb": 1}
    found = groups(spark, [" ".join([w] * n) for w, n in counts.items()], min_count=1, ratio=4)
    assert {r[0]: r[5] for r in found} == dict.fromkeys(counts, "aaaaaa")


def test_no_words(spark):
    assert groups(spark, [None, "", "short"]) == []
