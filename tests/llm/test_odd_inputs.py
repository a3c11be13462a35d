"""Inputs that once hung, crashed or lost text. All pages, passwords and addresses are made up for the test."""

from __future__ import annotations

import time

import pytest
from tokenizers import Tokenizer

from orderpulse.llm.html_text import main_text
from orderpulse.llm.surrogates import pseudonymise
from orderpulse.llm.token_counts import count_tokens
from orderpulse.llm.tokens import tokenizer_path

LONG = "The ship lay at the quay in the rain, and nobody of the crew was on deck when the harbour master came. "
ARTICLES = {
    "ru": "Корабль стоял у причала под дождём, и никого из команды не было на палубе, когда пришёл начальник порта. ",
    "it": "La nave era ferma al molo sotto la pioggia e nessuno dell'equipaggio stava sul ponte quando arrivò il capitano. ",
    "ja": "船は雨の中で岸壁に停泊しており、港長が来たとき乗組員は誰も甲板にいなかった。" * 3,
}


@pytest.mark.parametrize("language", ARTICLES)
def test_articles_without_known_stop_words(language):
    text = ARTICLES[language] * 3
    menu = "".join(f"<li><a href='/{i}'>{ARTICLES[language][:30]}</a></li>" for i in range(9))
    assert main_text(f"<body><ul>{menu}</ul><div><p>{text}</p><p>{text}</p></div></body>") == " ".join([text.strip()] * 2)


@pytest.mark.parametrize(
    "dropped",
    [
        "<p class='advert'>Buy the best of the boots in the town, for you and for all of your friends, and be happy with them.</p>",
        "<p hidden>Seen by none of the readers of the page, as it is hidden from all of them by the people who made it.</p>",
        "<a href='/x'><div>The tale of the boat and of the man who was at the wheel of it when the storm came up.</div></a>",
    ],
)
def test_furniture_in_paragraphs_and_links(dropped):
    assert main_text(f"<body><p>{LONG}</p>{dropped}<p>{LONG}</p></body>") == " ".join([LONG.strip()] * 2)


def test_stray_quotes_hide_no_text():
    page = "".join(f'<p class="a"">{i} {LONG}</p>' for i in range(4))
    assert main_text(f"<body>{page}</body>") == " ".join(f"{i} {LONG.strip()}" for i in range(4))


def test_many_short_blocks_take_one_pass():
    start = time.monotonic()
    main_text("<table>" + "<tr><td>7</td></tr>" * 100_000 + "</table>")
    assert time.monotonic() - start < 20


def test_surrogates_always_end(spark):
    texts = ["Password: ________________", "Password: длинныйпароль", "Mail ___@___.com or ___@___.org", "call +15551234567"]
    texts += [f"secret = {c}______________" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, _new int")
    found = {r.doc_id: r.text for r in pseudonymise(rows, "made up").collect()}
    assert found[0] == texts[0]
    assert "пароль" not in found[1] and "5551234567" not in found[3]
    assert len(set(found.values())) == len(texts) and not set(list(found.values())[4:]) & set(texts)
    with pytest.raises(ValueError):
        pseudonymise(rows, "")


def test_long_runs_of_white_space_are_counted(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [" " * 1_000_000, "a" + "\n" * 700_000 + "b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(rows, path, str(tmp_path / "cache")).collect()}
    library = Tokenizer.from_file(path)
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
