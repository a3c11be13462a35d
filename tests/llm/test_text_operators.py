"""Each operator against a plain version of it, over rows that include odd ones."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict

import numpy as np

from orderpulse.llm import decontamination
from orderpulse.llm.decontamination import contamination
from orderpulse.llm.forest_dedup import _signature, link_duplicates
from orderpulse.llm.quality_rules import FEATURES, first_rule, judge, learn_rules, text_statistics
from orderpulse.llm.substring_dedup import remove_repeats

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_matches_every_window(spark, texts, documents, no_documents):
    long_text = plain(texts[3][1] if len(plain(texts[3][1])) > 30 else texts[99 % len(texts)][1])
    items = [
        ("a", " ".join(long_text[5:30])),
        ("b", "ONE"),
        ("c", " ".join(plain(texts[60][1])[:13])),
        ("d", None),
        ("e", "?!"),
        ("f", "nowhere to be found"),
        (None, " ".join(plain(texts[62][1])[40:60])),
        ("a", " ".join(long_text[5:30])),
    ]
    windows = defaultdict(set)
    for item, text in items:
        words = plain(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(item)
    expected = []
    for doc, text in texts:
        words, hit, found = plain(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    table = spark.createDataFrame(items, "item_id string, text string")
    assert Counter(map(tuple, contamination(documents, table).collect())) == Counter(expected)
    assert sum(row[5] for row in expected) > 5
    assert contamination(documents, table.limit(0)).where("contaminated").isEmpty()
    assert contamination(no_documents, table).isEmpty()


def test_contamination_is_the_same_with_too_many_windows_to_broadcast(spark, texts, documents, monkeypatch):
    items = [(str(i), " ".join(plain(text)[3:40])) for i, text in texts[:70:3]] + [("one", "ONE")]
    table = spark.createDataFrame(items, "item_id string, text string")
    expected = Counter(map(tuple, contamination(documents, table).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert Counter(map(tuple, contamination(documents, table).collect())) == expected


def test_repeated_passages_leave_the_first_copy(texts, documents, no_documents):
    first = {}
    for doc, text in texts:
        words = spaced(text)
        for i in range(len(words) - 49):
            run = tuple(words[i : i + 50])
            if doc is not None:
                first[run] = min(doc, first.get(run, doc))
    expected = []
    for doc, text in texts:
        words, gone = spaced(text), set()
        for i in range(len(words) - 49):
            if doc is not None and first[tuple(words[i : i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert Counter(map(tuple, remove_repeats(documents).collect())) == Counter(expected)
    assert sum(row[2] for row in expected) > 1000
    assert remove_repeats(no_documents).isEmpty()


def test_near_duplicates_reach_the_smallest_id(texts, documents, no_documents):
    def shingles(text: str | None) -> frozenset:
        words = spaced((text or "").translate(LOWER))
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))

    sets = {doc: shingles(text) for doc, text in texts if doc is not None}
    component = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 80 * len(one | other) and component[b] < component[a]:
                    component[a], changed = component[b], True
    expected = Counter(
        (doc, len(shingles(text)), component.get(doc), doc is None or component[doc] == doc) for doc, text in texts
    )
    got = link_duplicates(documents, shingle_words=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None) == Counter(
        {row: n for row, n in expected.items() if row[0] is not None}
    )
    assert [r.kept for r in got if r.doc_id is None] == [True]
    assert len(set(component.values())) < len(component) - 5
    assert link_duplicates(no_documents).isEmpty()


def test_near_duplicates_inside_a_crowd_from_one_template(spark):
    template = [f"t{i}" for i in range(87)]
    rows = [(i, " ".join(template + [f"w{i}x{k}" for k in range(13)])) for i in range(1500)]
    # Any two texts are 77% alike; these few pairs share four more words, which makes 83%.
    pairs = {i: i + 700 for i in range(0, 600, 50)}
    for a, b in pairs.items():
        rows[b] = b, " ".join(template + [f"w{a}x{k}" for k in range(4)] + [f"w{b}x{k}" for k in range(9)])
    found = link_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).collect()
    assert {r.component_id: r.doc_id for r in found if not r.kept} == pairs


def test_paths_tell_very_long_texts_apart():
    draw = np.random.default_rng(3)
    first, other = (draw.integers(0, 1 << 63, 300_000, dtype=np.uint64) for _ in range(2))
    near = np.concatenate([first[:290_000], other[:10_000]])
    a, b, c = (np.frombuffer(_signature(s)[0], dtype=">u2") for s in (first, near, other))
    assert (a == b).mean() > 0.8
    assert (a == c).mean() < 0.1


def test_text_statistics(texts, documents):
    expected = []
    for doc, text in texts:
        words = spaced(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if spaced(line)]
        expected.append((doc, len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated)))
    got = text_statistics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_rules_learned_from_labels_hold_for_other_documents(spark):
    """Made-up documents: every third one is littered with marks, and half of each kind has a label."""
    good = "plain words that follow each other number {} in an ordinary sentence without any litter {} {}"
    rows = [(i, good.format(i, i * 7, i * 13) if i % 3 else good.format(i, i, i).replace(" ", "$$ ")) for i in range(300)]
    labels = [(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(1000, 0), (1, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge(documents, truth).collect()}
    assert kept == {i: i % 3 > 0 for i in range(300)}
    assert judge(documents, truth.limit(0)).where("not kept").isEmpty()
    assert judge(documents.limit(0), truth).isEmpty()


def test_rules_find_rare_kinds_of_bad_documents(spark):
    """Made-up rates: one in a hundred rows is bad, by one of two rates."""
    draw = np.random.default_rng(5)
    rates = draw.uniform(0.4, 0.6, (6000, len(FEATURES)))
    rates[:40, 2] = draw.uniform(0.2, 0.3, 40)
    rates[40:60, 3] = draw.uniform(0.8, 0.9, 20)
    rows = [(i, i < 60, *map(float, r)) for i, r in enumerate(rates)]
    labelled = spark.createDataFrame(rows, "doc_id long, reject boolean, " + ", ".join(f"{f} double" for f in FEATURES))
    rejected = labelled.where(first_rule(learn_rules(labelled)).isNotNull())
    assert {r.doc_id for r in rejected.collect()} == set(range(60))
