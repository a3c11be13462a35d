"""Token streams, shards, page texts, surrogates and chat pairs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderpulse.llm.concatenation import pack
from orderpulse.llm.html_text import extract_text, main_text
from orderpulse.llm.preferences import format_preferences
from orderpulse.llm.sharding import difference, shard_by_bytes
from orderpulse.llm.surrogates import pseudonymise
from orderpulse.llm.token_counts import count_tokens
from orderpulse.llm.tokens import tokenizer_path

ODD_TEXTS = ["it's <|endoftext|> x", " a  b\n\nc ", "Ünï ΑΣ. İx", "日本 語。 a　b", "é ́a", "1234 5a6!? ,,a"]


@pytest.fixture(scope="module")
def more_documents(spark, documents):
    odd = spark.createDataFrame([(200 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return documents.select("doc_id", "text").union(odd)


def test_packed_pieces_join_to_the_tokens_of_each_text(spark, more_documents, no_documents):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack(more_documents.where("doc_id > 0"), path, length=128).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in more_documents.where("doc_id > 0").collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        parts = sorted(by_document[doc], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in parts) == ids.tobytes()
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, parts in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 128 or sequence == len(by_sequence) - 1
    assert pack(no_documents, path).isEmpty()


def test_counts_equal_the_library_and_come_from_the_cache(spark, more_documents, tmp_path):
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    expected = Counter(
        (doc, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False)))
        for doc, text in more_documents.collect()
    )
    first = count_tokens(more_documents, path, cache)
    assert Counter(tuple(r)[:3] for r in first.collect()) == expected
    stored = spark.read.parquet(cache).count()
    again = count_tokens(more_documents, path, cache)
    assert Counter(tuple(r)[:3] for r in again.collect()) == expected
    assert spark.read.parquet(cache).count() == stored == more_documents.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_shards_keep_equal_texts_together_and_bytes_even(documents, no_documents):
    placed = shard_by_bytes(documents.where("doc_id <> 99"), shards=4).join(documents.select("doc_id", "text"), "doc_id").distinct()
    slots, sizes, shard_of = defaultdict(set), Counter(), {}
    for r in placed.collect():
        slots[r.shard].add(r.slot)
        sizes[r.shard] += r["size"]
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
    assert all(s == set(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert shard_by_bytes(no_documents).isEmpty()


def test_differencing_cancels_spreads():
    places = difference([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])
    sums = [0, 0]
    for size, place in zip([8, 7, 6, 5, 4], places):
        sums[place[0]] += size
    assert sorted(sums) == [14, 16]


def test_main_text_of_a_page(spark):
    """A made-up page with every kind of page furniture around a short article."""
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
    <div class="cookie-notice">We use cookies to make this site better for you and for all of our partners in the world.</div>
    <article><h1>Head &amp; tail</h1><p>Short.<p>The   article has a <b>long</b>&nbsp;paragraph that is<br>about nothing in
    particular but it goes on for a while.</p><p>End</p><section id="comments"><p>Me too, and I have a lot to say about
    this article that nobody wanted to read at all.</p></section></article>
    <aside>Read more of the same in our other articles, which are all of them as good as this one.</aside>
    <form><label>Your name</label></form><footer>&copy; us</footer>"""
    text = (
        "Head & tail Short. The article has a long paragraph that is about nothing in particular "
        "but it goes on for a while. End"
    )
    assert main_text(page) == text
    bare = "<p>It was one of the days on which the sun had not come out and it was as if it would never be seen again.</p><p>Yes.</p>"
    assert main_text(bare).endswith("again. Yes.")
    rows = [(1, page, "old"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "<article><p>a < b", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, text), (2, ""), (3, ""), (3, ""), (4, "a < b")]


LONG = "It was one of the days on which the sun had not come out and it was as if it would never be seen again."


def test_short_blocks_beside_furniture_stay_in_the_article():
    page = f"""<article><h1>Title</h1><div class="share">Share this</div><p>{LONG}</p>
    <div class="advert">Buy one of these, and get one more of them for free if you are among the first.</div><p>The end.</p></article>"""
    assert main_text(page) == f"Title {LONG} The end."


def test_page_wrappers_are_no_furniture():
    menu = "<nav><a href='/'>Home</a></nav>"
    notice = f'<div class="cookie-notice"><p>{LONG}</p></div>'
    for page in (
        f'<body class="single no-sidebar">{menu}<article><p>{LONG}</p></article></body>',
        f'<body class="sidebar-left"><p>{LONG}</p></body>',
        f'<body><form id="page">{menu}<div><p>{LONG}</p></div>{notice}</form></body>',
        f'<div class="content sidebar-left">{menu}<article class="post share"><p>{LONG}</p></article>{notice}</div>',
        f'<div class="has-sidebar"><p>{LONG}</p></div>',
        f'<article><svg class="icon"/><p>{LONG}</p></article>',
    ):
        assert main_text(page) == LONG, page
    assert main_text(f"<body>{menu}{notice}</body>") == ""


def test_surrogates_are_consistent_and_of_the_same_format(spark):
    """All personal data here is made up for this test."""
    rows = [
        (1, "Mail jo.do7@mail.example.com or call +1 (017) 555-7713, says Mrs. Anna Miller."),
        (2, "JO.DO7@mail.example.com again; card 4111 1111 1111 1111, host 10.1.2.3, token = \"0123456789abcdef0123\""),
        (3, "Ask Herr Miller in version 2.0 of chapter 12."),
        (4, None),
        (5, ""),
        (None, "10.1.2.3"),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonymise(table, "key").collect()}
    assert {doc: r.n_replaced for doc, r in got.items()} == {1: 4, 2: 4, 3: 1, 4: 0, 5: 0, None: 1}
    everything = " ".join(r.text or "" for r in got.values())
    for value in ("jo.do7", "JO.DO7", "555-7713", "Miller", "Anna", "4111", "10.1.2.3", "0123456789abcdef0123"):
        assert value not in everything
    address = got[1].text.split()[1]
    assert got[2].text.split()[0] == address and address.count("@") == 1
    assert got[1].text.split()[-1].rstrip(".") == got[3].text.split()[2]
    assert got[None].text == got[2].text.split("host ")[1].split(",")[0]
    assert got[3].text.endswith("in version 2.0 of chapter 12.") and got[4].text is None
    assert pseudonymise(table.limit(0), "key").isEmpty()


def test_long_runs_without_spaces_are_searched_once(spark):
    """A made-up address behind two million characters that could begin one."""
    run = "a-1" * 500_000 + "-" * 500_000
    rows = [(1, f"{run} jo@mail.example.com"), (2, "z5" * 250_000)]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert got[1].text.startswith(run + " ") and not got[1].text.endswith("jo@mail.example.com")
    assert (got[1].n_replaced, got[2].n_replaced, got[2].text) == (1, 0, rows[1][1])


def test_colliding_surrogates_are_drawn_again(spark):
    """Made-up addresses so short that many first surrogates fall together."""
    letters = "abcdefghijklmnopqrst"
    names = [f"{a}{n}@{b}.com" for a in letters for b in letters for n in range(3)]
    documents = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    assert pseudonymise(documents, "key").select("text").distinct().count() == len(names)


def test_surrogates_stay_distinct_as_written(spark):
    """Made-up phone numbers under one country code, and made-up people who share a surname."""
    phones = [f"+123 {n // 1000:02d} {n % 1000:03d} 555" for n in range(40_000)]
    people = [f"Mrs {a}{b}{c} Miller" for a in "ABCDE" for b in "aeiou" for c in ("lna", "rta", "nna")]
    rows = spark.createDataFrame(list(enumerate(phones + people)), "doc_id long, text string")
    texts = [r.text for r in pseudonymise(rows, "key").collect()]
    assert len(set(texts)) == len(texts) and not set(texts) & set(phones + people)
    assert sum(t.startswith("+123 ") for t in texts) == len(phones)


def test_preferences_share_one_prompt(spark):
    """Made-up chat turns."""
    ask, good, bad = ("user", "Why <|user|> ?"), ("assistant", "Because."), ("assistant", "No.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [(None, None), bad]), (4, [ask, good, ask, good], [ask, good, ask])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert got[1].prompt == "<|user|>\nWhy < |user|> ?<|end|>\n" and got[1].n_prompt_turns == 1
    assert [got[1].chosen[s.start : s.start + s.length] for s in got[1].chosen_trained] == ["Because.<|end|>"]
    assert [got[1].rejected[s.start : s.start + s.length] for s in got[1].rejected_trained] == ["No.<|end|>"]
    assert (got[2].chosen, got[2].rejected, got[2].chosen_trained) == ("", "", [])
    assert got[3].prompt == "" and got[3].rejected.startswith("<|user|>\n<|end|>\n<|assistant|>")
    assert got[4].n_prompt_turns == 3 and got[4].rejected == ""
