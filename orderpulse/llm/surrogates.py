"""Personal data replaced by made-up data of the same kind.

Every detected entity (address, number, secret, name) becomes a surrogate that
a secret key determines, so the same entity reads the same everywhere.
Surrogates keep the format: digits stand for digits, letters for letters of
the same script and case, given names keep the gender their title shows.

Distinct entities must not fall together, nor a surrogate name a real one.
All distinct entities of the corpus are therefore checked; those that collide
draw again. Only they need a table, which is joined to the documents they
occur in; every other surrogate follows from the key alone.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, pinned, read_table, stored

ENTITY = re.compile(
    r"""
    (?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b["']?\s*[:=]\s*["']?)(?P<secret>[\w+/=-]{12,})
  | \b(?P<key>(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{30,}|sk-[0-9A-Za-z_-]{20,}|[0-9a-f]{32,})\b
  | \b(?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){3,7}(?:[ ]?[0-9A-Z]{1,3})?)\b
  | (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))(?!\w|\.[0-9])
  | (?<![\w.])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?!\w)
  | (?<!\w)(?P<phone>\+[0-9]{8,15}|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4})(?!\w)
  | (?<!\w)(?P<id>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)
  | (?<!\w)(?:(?P<mr>Mr|Herr|Monsieur|Señor|Господин|Κύριος)|(?P<ms>Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа|Κυρία))\.?[ ]
    (?:(?P<given>[^\W\d_a-zß-ÿ][^\W\d_]+)[ ])?(?P<surname>[^\W\d_a-zß-ÿ][^\W\d_]+)
    """,
    re.X,
)
#: What follows the local part of a mail address.
MAIL_HOST = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
DIGIT = re.compile("[0-9]")
#: A letter or digit of any script.
WRITTEN = re.compile(r"[^\W_]")
#: Draws after which a surrogate no longer keeps the marks of a secret or the length of an address, so that some is free.
PATIENCE = 8
#: A text without a digit, one of these titles, or one of these words in any case holds no entity but mail addresses.
TITLES = ("Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Госпо", "Κύρι", "Κυρία")
SECRET_WORDS = ("token", "secret", "passw", "key")
# Given names by gender and script.
GIVEN = {
    ("mr", "latin"): "Adam Bruno Carlos David Erik Felix Henri Ivan Jonas Leo Martin Oscar Paul Simon Thomas Victor".split(),
    ("ms", "latin"): "Alice Berta Clara Diana Elena Flora Greta Helena Irene Julia Laura Maria Nora Olga Rosa Sofia".split(),
    ("mr", "cyrillic"): "Алексей Борис Виктор Дмитрий Иван Михаил Николай Сергей".split(),
    ("ms", "cyrillic"): "Анна Вера Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("mr", "greek"): "Αλέξης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Σταύρος".split(),
    ("ms", "greek"): "Άννα Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Σοφία".split(),
}
# Letters that may stand for each other in a name, by script: vowels, then the rest.
LETTERS = {
    "latin": ("aeiou", "bcdfghklmnprstvwz"),
    "cyrillic": ("аеиоуя", "бвгдзклмнпрстфх"),
    "greek": ("αεηιουω", "βγδζθκλμνπρστφχ"),
}
#: Kinds that ``ENTITY`` finds as one value; a name may have two.
SINGLE = ("secret", "key", "iban", "ip", "card", "phone", "id")
#: The country code of a phone number, which its surrogate keeps.
COUNTRY = re.compile(r"\+[0-9]{1,3}(?=[ .(-])")


def _script(word: str) -> str:
    first = word[:1].lower()
    return "cyrillic" if "а" <= first <= "я" else "greek" if "ά" <= first <= "ώ" else "latin"


def _mail(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the first mail address from ``at`` on.

    The local part is read backwards from the @, so a long run of letters
    without one costs nothing.
    """
    for host in MAIL_HOST.finditer(text, at):
        start = host.start()
        while start > at and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        if start < host.start():
            return start, host.end()
    return None


def _entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity; a name may give two."""
    mail = _mail(text, 0) if "@" in text else None
    others = DIGIT.search(text) or any(t in text for t in TITLES) or any(w in text.lower() for w in SECRET_WORDS)
    found = ENTITY.search(text) if others else None
    while mail or found:
        if mail and (not found or mail[0] <= found.start()):
            start, end = mail
            if WRITTEN.search(text, start, end):
                yield start, end, "email", text[start:end]
        else:
            end = found.end()
            for kind in SINGLE:
                # A line to fill in, such as "Password: ____________", holds nothing.
                if found[kind] and WRITTEN.search(found[kind]):
                    yield *found.span(kind), kind, found[kind]
            if found["surname"]:
                if found["given"]:
                    yield *found.span("given"), "given mr" if found["mr"] else "given ms", found["given"]
                yield *found.span("surname"), "surname", found["surname"]
        if mail and mail[0] < end:
            mail = _mail(text, end)
        if found and found.start() < end:
            found = ENTITY.search(text, end)


def canonical(kind: str, value: str) -> str:
    """What all spellings of an entity have in common."""
    if kind in ("phone", "card", "id"):
        country = COUNTRY.match(value) if kind == "phone" else None
        digits = re.sub(r"[^0-9]", "", value[country.end() :] if country else value)
        return f"{country[0]} {digits}" if country else digits
    if kind == "iban":
        return value.replace(" ", "")
    return value if kind in ("secret", "key") else value.lower()


def _draws(key: bytes, kind: str, name: str, attempt: int) -> Iterator[int]:
    """An endless stream of numbers that key, entity and attempt determine."""
    block = 0
    while True:
        yield from hmac.new(key, f"{kind}\0{name}\0{attempt}\0{block}".encode(), hashlib.sha256).digest()
        block += 1


def _like(char: str, draw: int) -> str:
    """A character of the same class."""
    if char in string.digits:
        return string.digits[draw % 10]
    if char.lower() in string.ascii_lowercase:
        other = string.ascii_lowercase[draw % 26]
        return other if char.islower() else other.upper()
    if char.isalnum():
        letters = "".join(LETTERS[_script(char)])
        other = letters[draw % len(letters)]
        return other.upper() if char.isupper() else other
    return char


def _luhn(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def surrogate(key: bytes, kind: str, name: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical entity."""
    draws = _draws(key, kind, name, attempt)
    if kind == "email":
        local, _, domain = name.partition("@")
        label = domain.split(".")[0]
        local += "x" * (attempt if attempt >= PATIENCE or not WRITTEN.search(local + label) else 0)
        return f"{''.join(map(_like, _plain(local), draws))}@{''.join(map(_like, _plain(label), draws))}.example"
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    if kind == "card":
        body = "".join(map(_like, name, draws))
        return body[:-1] + str((10 - _luhn(body[:-1] + "0")) % 10) if _luhn(name) == 0 else body
    if kind == "iban":
        return name[:2] + "".join(map(_like, name[2:], draws))
    if kind.startswith("given"):
        # Every further attempt joins one more name, so there are enough for any number of people.
        names = GIVEN[kind[6:], _script(name)]
        return "".join(names[next(draws) % len(names)] for _ in range(attempt + 1)).lower()
    if kind == "surname":
        vowels, others = LETTERS[_script(name)]
        drawn = [(vowels if i % 2 else others) for i in range(max(len(name), 5))]
        return "".join(letters[next(draws) % len(letters)] for letters in drawn)
    if kind == "key" and re.fullmatch("[0-9a-f]+", name) or kind == "secret" and re.fullmatch("[0-9a-f]+", name):
        return "".join("0123456789abcdef"[d % 16] for d, _ in zip(draws, name))
    prefix = re.match(r"(?:AKIA|ASIA|gh[pousr]_|sk-)?", name)[0] if kind == "key" else ""
    if kind == "phone" and name.startswith("+"):
        prefix = name[: name.index(" ") + 1]
    rest = name[len(prefix) :]
    if kind == "secret" and attempt >= PATIENCE:
        rest = "x" * len(rest)
    return prefix + "".join(map(_like, rest, draws))


def _plain(part: str) -> str:
    """A letter outside ASCII is drawn anew like any other."""
    return "".join(c if c.isascii() else "x" for c in part)


def _rendered(kind: str, value: str, new: str) -> str:
    """A canonical surrogate in the format of the value it replaces."""
    if kind in ("phone", "card", "id", "iban"):
        kept = COUNTRY.match(value) if kind == "phone" else None
        start = kept.end() if kept else 0
        fill = iter(new[start + 1 :] if kept else new)
        return value[:start] + "".join(next(fill) if c.isalnum() else c for c in value[start:])
    if kind in ("surname", "given mr", "given ms"):
        return new.upper() if value.isupper() and len(value) > 1 else new.capitalize()
    return new


def replace_entities(text: str, key: bytes, redrawn: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with surrogates, and how many entities were replaced."""
    parts, at, n = [], 0, 0
    for start, end, kind, value in _entities(text):
        name = canonical(kind, value)
        new = redrawn.get((kind, name)) or surrogate(key, kind, name)
        parts += text[at:start], _rendered(kind, value, new)
        at, n = end, n + 1
    return "".join(parts) + text[at:], n


def _redrawn(entities: DataFrame, draw: Callable) -> DataFrame:
    """(kind, name, new) for the entities whose first surrogate is taken."""
    schema = "kind string, name string, attempt int, new string"
    drawn = stored(entities.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema), "surrogates")
    names = drawn.select("kind", F.col("name").alias("new"))
    while True:
        # Of those that share a surrogate, the smallest entity keeps it.
        first = drawn.groupBy("kind", "new").agg(F.min("name").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = drawn.join(first, ["kind", "new"]).where("name <> holder").select("kind", "name", "attempt")
        real = drawn.join(names, ["kind", "new"], "left_semi").select("kind", "name", "attempt")
        again = pinned(shared.union(real).distinct())
        if again.isEmpty():
            return drawn.where("attempt > 0").select("kind", "name", "new")
        next_draw = again.withColumn("attempt", F.col("attempt") + 1).mapInArrow(draw, schema)
        drawn = stored(drawn.join(again, ["kind", "name"], "left_anti").unionByName(next_draw), "surrogates")


def pseudonymise(documents: DataFrame, key: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with surrogates for personal data, and their number as n_replaced.

    Texts without personal data, null and empty ones stay as they are. All other
    columns and repeated rows are kept; a column named n_replaced is replaced.
    Rows without an id get the surrogates that the key alone determines.
    """
    if not key:
        raise ValueError("surrogates need a secret key; whoever knows it can tell whom they stand for")
    secret = key.encode()
    own = "_" * (1 + max(map(len, documents.columns)))  # begins names that no column has
    doc_type = documents.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            found = [
                (i, kind, canonical(kind, value))
                for i, text in enumerate(batch.column("text").to_pylist())
                for kind, value in {e[2:] for e in _entities(text or "")}
            ]
            rows, kinds, names = zip(*found) if found else ((), (), ())
            docs = batch.column("doc").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([docs, pa.array(kinds, pa.string()), pa.array(names, pa.string())], ["doc", "kind", "name"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(secret, *entity) for entity in zip(*(c.to_pylist() for c in batch.columns[:3]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(new, pa.string())], ["kind", "name", "attempt", "new"])

    rows = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = stored(rows.mapInArrow(find, f"doc {doc_type}, kind string, name string"), "entities")
    redrawn = _redrawn(found.select("kind", "name").distinct(), draw)
    # Written first, so that the planner knows how small it usually is.
    special = stored(
        found.join(redrawn, ["kind", "name"]).groupBy("doc").agg(F.collect_set(F.struct("kind", "name", "new")).alias(f"{own}new")),
        "redrawn-surrogates",
    )
    rest = [c for c in documents.columns if c != "n_replaced"]
    place = rest.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            texts, counts = [], []
            for text, new in zip(batch.column(place).to_pylist(), batch.column(len(rest)).to_pylist()):
                table = {(e["kind"], e["name"]): e["new"] for e in new or ()}
                text, n = replace_entities(text, secret, table) if text else (text, 0)
                texts.append(text)
                counts.append(n)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*rest, "n_replaced"])

    joined = documents.select(*rest).join(special.withColumnRenamed("doc", f"{own}doc"), F.col(id_col) == F.col(f"{own}doc"), "left")
    schema = documents.select(*rest, F.lit(0).cast("long").alias("n_replaced")).schema
    return joined.select(*rest, f"{own}new").mapInArrow(replace, schema)


def surrogate_key() -> str:
    """The secret that SURROGATE_KEY holds, so that all jobs use the same surrogates; else one for this run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return pseudonymise(read_table(spark, folder, "documents", "doc_id", "text"), surrogate_key())
