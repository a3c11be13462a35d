"""Groups words with their misspellings by walking a trie of all words, one letter a level.

The trie is a table of nodes: each prefix of a word, the letters that can follow it,
and the word's count where one ends. A state pairs two nodes that differ by exactly one
edit, and stands for every pair of words below them. Level by level, states take a letter
that can follow both nodes, and new states start wherever one letter is left out or put
in another's place. States whose nodes are both whole words are neighbours.

Words share the states of their common prefix, so frequent beginnings cost no more than
rare ones. Words beyond ``LONGEST`` letters would need a level for each letter; they are
compared by hashes of the word without each of its letters instead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, pinned, stored
from orderpulse.llm.word_hashes import FACTOR, INVERSE

#: A to Z are lower-cased first; no other letter is.
WORD = re.compile("[a-zÀ-ÿ]+")
GAP = re.compile("[^a-zÀ-ÿ]")
#: Letters of the longest words in the trie.
LONGEST = 32
#: Characters of text searched at a time, and distinct words a task counts before it passes them on.
BLOCK, HELD_WORDS = 1 << 20, 200_000


def word_counts(documents: DataFrame, text_col: str, min_letters: int) -> DataFrame:
    """word and n for every word of at least ``min_letters`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in found.items() if len(w) >= min_letters}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in few_at_a_time(batches):
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                text, at = (text or b"").lower().decode(), 0
                while at < len(text):
                    gap = GAP.search(text, at + BLOCK)
                    end = gap.start() if gap else len(text)
                    found.update(WORD.findall(text, at, end))
                    at = end
            if len(found) > HELD_WORDS:
                yield counted()
                found.clear()
        yield counted()

    counts = documents.select(text_col).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def trie(words: DataFrame) -> DataFrame:
    """node, its depth, the letters that follow it (at most the alphabet), and n where it is a word."""
    ends = F.length("word")
    steps = words.select("word", "n", F.explode(F.sequence(F.lit(0), ends)).alias("depth"))
    letter = F.when(F.col("depth") < ends, F.expr("substr(word, depth + 1, 1)"))
    return (
        steps.groupBy(F.expr("left(word, depth)").alias("node"), "depth")
        .agg(F.collect_set(letter).alias("next"), F.max(F.when(F.col("depth") == ends, F.col("n"))).alias("n"))
    )


def _walked(words: DataFrame) -> list[DataFrame]:
    """Pairs of words of up to ``LONGEST`` letters that differ by one edit, each pair once, by level."""
    nodes = stored(trie(words), "trie", "depth")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    states, found = None, []
    for depth in range(1, deepest + 1):
        # The edits that can be made here: leave out a letter, or swap it for a later one of the alphabet.
        above = nodes.where(F.col("depth") == depth - 1).select("node", "next", F.explode("next").alias("letter"))
        left = F.concat("node", "letter").alias("a")
        fresh = above.select(left, F.explode(F.filter("next", lambda x: x > F.col("letter"))).alias("other"), "node").select(
            "a", F.concat("node", "other").alias("b"), F.lit("").alias("left_out")
        )
        # Of equal letters in a row, only the last is left out: the others give the same word.
        fresh = fresh.union(above.select(left, F.col("node").alias("b"), F.col("letter").alias("left_out")))
        if states is not None:
            letter = states.select("a", "b", F.explode("shared").alias("letter"))
            fresh = fresh.union(letter.select(F.concat("a", "letter"), F.concat("b", "letter"), F.lit("")))
        ends_a = nodes.where(F.col("depth") == depth).select(F.col("node").alias("a"), F.col("next").alias("next_a"), F.col("n").alias("n_a"))
        ends_b = nodes.where(F.col("depth").isin(depth - 1, depth))
        ends_b = ends_b.select(F.col("node").alias("b"), F.col("next").alias("next_b"), F.col("n").alias("n_b"))
        shared = F.array_remove(F.array_intersect("next_a", "next_b"), F.col("left_out"))
        states = fresh.join(ends_a, "a").join(ends_b, "b").select("a", "b", "n_a", "n_b", shared.alias("shared"))
        states = stored(states.where((F.size("shared") > 0) | (F.col("n_a") + F.col("n_b")).isNotNull()), "states")
        found.append(states.where((F.col("n_a") + F.col("n_b")).isNotNull()).select("a", "n_a", "b", "n_b"))
    return found


def _hashed(words: DataFrame) -> DataFrame:
    """Pairs of long words that differ by one edit, each pair once.

    Without the letter that differs, both words have one hash. Every candidate is
    then compared letter by letter.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches, 1):
            letters = np.frombuffer(batch.column("word")[0].as_py().encode("latin-1"), dtype=np.uint8)
            powers = np.full(len(letters), FACTOR)
            powers[0] = 1
            sums = np.cumsum((letters + np.uint64(1)) * np.multiply.accumulate(powers))
            before = np.concatenate((np.zeros(1, np.uint64), sums[:-1]))
            without = before + (sums[-1] - sums) * INVERSE
            first = np.append(True, letters[1:] != letters[:-1])
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(np.full(len(letters) + 1, batch.column("id")[0].as_py())),
                    "hash": pa.array(np.append(without, sums[-1]).view(np.int64)),
                    "place": pa.array(np.append(np.arange(1, len(letters) + 1), 0).astype(np.int32)),
                    "first": pa.array(np.append(first, False)),
                }
            )

    named = stored(words.withColumn("id", F.xxhash64("word")), "long-words")
    made = stored(named.select("id", "word").mapInArrow(hashes, "id long, hash long, place int, first boolean"), "long-word-hashes")
    whole = made.where("place = 0").select("hash", F.col("id").alias("id_b"))
    left_out = made.where("first").join(whole, "hash").select("id", "id_b", "place", F.lit(True).alias("shorter"))
    one = made.where("place > 0").select("id", "hash", "place")
    swapped = one.join(one.select("hash", "place", F.col("id").alias("id_b")), ["hash", "place"]).where("id < id_b")
    pairs = left_out.union(swapped.select("id", "id_b", "place", F.lit(False)))
    a = named.select("id", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = named.select(F.col("id").alias("id_b"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    rest = F.expr("substr(a, place + 1) = substr(b, if(shorter, place, place + 1))")
    same = F.expr("left(a, place - 1) = left(b, place - 1)") & rest & (F.col("a") != F.col("b"))
    return pairs.join(a, "id").join(b, "id_b").where(same).select("a", "n_a", "b", "n_b")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Each word's root: where its chain of forms ends. Every turn doubles the steps taken."""
    roots = pinned(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = pinned(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = moved.drop("further")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return roots


def group_variants(
    documents: DataFrame, *, text_col: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every frequent word with its count n, its near words (n_near), its form, form_n and its root.

    Words are the longest runs of Latin letters (A to Z, and U+00C0 to U+00FF), with
    A to Z lower-cased, of at least ``min_letters`` letters and ``min_count``
    occurrences. Two words are near if one inserted, deleted or replaced letter
    turns one into the other. A word's form is its most frequent near word (ties:
    the smallest in code-point order) if that is at least ``ratio`` times as
    frequent, else null; its root is the last of the chain of forms, or itself.

    A null or empty text has no words, and very long texts and words are read
    whole. Repeated rows count again. An empty table gives an empty result. Columns
    other than the text do not matter.
    """
    words = stored(word_counts(documents, text_col, min_letters).where(F.col("n") >= min_count), "words")
    pairs = _walked(words.where(F.length("word") <= LONGEST))
    # The longest words of the trie are here as well, as they can be near longer ones.
    long = words.where(F.length("word") >= LONGEST)
    if not long.isEmpty():
        pairs.append(_hashed(long).where(F.greatest(F.length("a"), F.length("b")) > LONGEST))
    if not pairs:
        pairs = [words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("word").alias("b"), F.col("n").alias("n_b")).limit(0)]

    def towards(word: str, other: str) -> list[Column]:
        return [F.col(word).alias("word"), (-F.col(f"n_{other}")).alias("less"), F.col(other).alias("near")]

    sides = [p.select(*towards(*side)) for p in pairs for side in (("a", "b"), ("b", "a"))]
    near = sides[0]
    for side in sides[1:]:
        near = near.union(side)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    formed = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
