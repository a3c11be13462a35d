"""Learned quality rules: a decision list over text statistics.

``text_statistics`` describes each document by counts and rates that Spark
computes from the whole text. ``learn_rules`` fits an ordered list of
threshold conjunctions to labelled documents by sequential covering: each
rule is grown one condition at a time on two thirds of the labelled rows and
pruned on the rest, and the rows it covers are set aside before the next one.
``first_rule`` turns the list into one conditional expression. Spark does all
counting; the driver only sees one count per feature and threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import pinned, read_table, stored
from orderpulse.llm.words import SPACES, space_words

WINDOW = 5
#: Rates that rules may test.
FEATURES = ("symbol_rate", "mark_rate", "distinct_rate", "mean_word", "repeat_rate", "dup_line_rate")
#: Candidate thresholds per feature: the quantiles at these steps, of all rows and of those to reject.
STEPS = 32


@dataclass(frozen=True)
class Condition:
    """``feature`` above ``threshold``, or at most it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def text_statistics(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``documents`` without the text, with counts and rates of each whole text.

    Words lie between ASCII white space. n_dup_lines counts lines with a word
    that equal an earlier line; n_repeat_words the words inside five-word
    windows found at least twice in the text. Null and empty texts have zero
    counts and rates. Repeated rows stay. Columns named like a statistic are
    replaced.
    """
    own = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES)
    rest = [c for c in documents.columns if c != text_col and c not in own]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = documents.select(
        *rest,
        space_words(text).alias("_words"),
        lines.alias("_lines"),
        (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split(text, "!")) - 1).alias("_marks"),
    )

    def window_hash(start: Column) -> Column:
        return F.xxhash64(*[F.get("_words", start + k) for k in range(WINDOW)])

    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - WINDOW, F.lit(0)))
    hashed = counted.select(
        *rest,
        "n_symbols",
        "_marks",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, window_hash).alias("_hashes"),
    )
    # A repeated window is found by one sort of plain numbers: each hash gives
    # its low bits, as many as the text needs, to the position it stands at.
    block = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("_hashes") + F.lit(1)))).cast("long")
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    keyed = F.transform("_hashes", lambda h, i: h.bitwiseAND(-block).bitwiseOR(i.cast("long")))
    none = F.array().cast("array<bigint>")
    ordered = hashed.withColumn("_block", block).withColumn("_keys", F.when(repeats, F.sort_array(keyed)).otherwise(none))

    def hash_at(i: Column) -> Column:
        return F.get("_hashes", F.get("_keys", i).bitwiseAND(F.col("_block") - 1).cast("int"))

    twice = F.filter("_keys", lambda key, i: F.coalesce((hash_at(i) == hash_at(i - 1)) | (hash_at(i) == hash_at(i + 1)), F.lit(False)))
    places = ordered.withColumn(
        "_places", F.sort_array(F.transform(twice, lambda key: key.bitwiseAND(F.col("_block") - 1)))
    )
    covered = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    summed = places.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return summed.select(
        *rest,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        rate("n_symbols", "n_words").alias("symbol_rate"),
        rate("_marks", "n_words").alias("mark_rate"),
        rate("_distinct", "n_words").alias("distinct_rate"),
        rate("word_chars", "n_words").alias("mean_word"),
        rate("n_repeat_words", "n_words").alias("repeat_rate"),
        rate("n_dup_lines", "_n_lines").alias("dup_line_rate"),
    )


def _count(cells: DataFrame, rule: list[tuple[int, bool, int]]) -> DataFrame:
    """Cells that satisfy every (feature, above, bin) of a rule."""
    for feature, above, cut in rule:
        value = F.get("bins", F.lit(feature))
        cells = cells.where(value > cut if above else value <= cut)
    return cells


def _best_condition(rows: list, min_rows: int, failed: set[tuple[int, bool]]) -> tuple[float, tuple[int, bool, int]] | None:
    """The single condition with the largest precision gain, weighted by rejects kept.

    Features and directions in ``failed`` are left out.
    """
    bad_all = sum(r.bad for r in rows if r.feature == 0)
    all_all = sum(r.n for r in rows if r.feature == 0)
    best = None
    for feature in range(len(FEATURES)):
        bins = sorted((r.bin, r.bad, r.n) for r in rows if r.feature == feature)
        bad_low = n_low = 0
        for cut, bad, n in bins[:-1]:
            bad_low, n_low = bad_low + bad, n_low + n
            for above, b, m in ((False, bad_low, n_low), (True, bad_all - bad_low, all_all - n_low)):
                if m >= min_rows and (feature, above) not in failed:
                    gain = b * (b / m - bad_all / all_all)
                    if gain > 0 and (best is None or gain > best[0]):
                        best = gain, (feature, above, cut)
    return best


def learn_rules(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    reject_col: str = "reject",
    max_conditions: int = 3,
    min_rows: int = 5,
    min_precision: float = 0.9,
) -> list[list[Condition]]:
    """An ordered list of rules that tell rows to reject from rows to keep.

    ``labelled`` has the statistics and a boolean ``reject_col``; rows without
    a label are ignored. A rule enters the list if at least ``min_precision``
    of the held-out rows it covers are to be rejected, so rows to keep are
    rarely hit. Too few labelled rows, or none to reject, give no rules.
    """
    held_out = (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("held_out")
    known = pinned(labelled.where(F.col(reject_col).isNotNull()).select(held_out, F.col(reject_col).cast("long").alias("bad"), *FEATURES))
    rules: list[list[Condition]] = []
    while rule := _next_rule(known.where(first_rule(rules).isNull()), max_conditions, min_rows, min_precision):
        rules += _centred(known, [rule])
    return rules


def _next_rule(known: DataFrame, max_conditions: int, min_rows: int, min_precision: float) -> list[Condition]:
    """The best rule for the rows that no rule covers yet; empty if none is precise enough."""
    steps = [i / STEPS for i in range(1, STEPS)]
    # Rare kinds of rows to reject lie beyond the outermost quantile of all rows.
    reject = F.col("bad") == 1
    cuts = known.agg(
        *[F.percentile_approx(f, steps, 10_000).alias(f) for f in FEATURES],
        *[F.percentile_approx(F.when(reject, F.col(f)), [0.0, *steps, 1.0], 10_000).alias(f"bad_{f}") for f in FEATURES],
        *[F.max(F.when(~reject, F.col(f))).alias(f"top_{f}") for f in FEATURES],
    ).first()
    if cuts[0] is None or cuts[f"bad_{FEATURES[0]}"] is None:
        return []
    thresholds = [sorted({*cuts[f], *cuts[f"bad_{f}"], *([] if cuts[f"top_{f}"] is None else [cuts[f"top_{f}"]])}) for f in FEATURES]

    def bin_of(feature: int) -> Column:
        edges = F.array(*[F.lit(float(t)) for t in thresholds[feature]])
        return F.size(F.filter(edges, lambda t: F.col(FEATURES[feature]) > t))

    cells = pinned(
        known.select("held_out", "bad", F.array(*[bin_of(i) for i in range(len(FEATURES))]).alias("bins"))
        .groupBy("held_out", "bins")
        .agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n"))
    )
    failed: set[tuple[int, bool]] = set()
    while True:
        rule: list[tuple[int, bool, int]] = []
        while len(rule) < max_conditions:
            rows = (
                _count(cells.where(~F.col("held_out")), rule)
                .select(F.posexplode("bins").alias("feature", "bin"), "bad", "n")
                .groupBy("feature", "bin")
                .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
                .collect()
            )
            found = _best_condition(rows, min_rows, set() if rule else failed) if rows else None
            if found is None:
                break
            rule.append(found[1])
        if not rule:
            return []
        # Prune: keep the shortest start of the rule that does best on held-out rows.
        held = cells.where("held_out")
        scores = []
        for length in range(1, len(rule) + 1):
            bad, n = _count(held, rule[:length]).agg(F.sum("bad"), F.sum("n")).first()
            scores.append((((bad or 0) + 1) / ((n or 0) + 2), -length, (bad or 0) / n if n else 0.0))
        _, negative_length, precision = max(scores)
        if precision >= min_precision:
            return [Condition(FEATURES[f], above, float(thresholds[f][cut])) for f, above, cut in rule[:-negative_length]]
        # Another start may still tell some rows apart.
        failed.add(rule[0][:2])


def _centred(known: DataFrame, rules: list[list[Condition]]) -> list[list[Condition]]:
    """Each threshold moved half-way to the next larger value of a labelled row."""
    flat = [c for rule in rules for c in rule]
    if not flat:
        return rules
    above = known.agg(
        *[F.min(F.when(F.col(c.feature) > c.threshold, F.col(c.feature))).alias(f"c{i}") for i, c in enumerate(flat)]
    ).first()
    middle = iter([c.threshold if v is None else (c.threshold + v) / 2 for c, v in zip(flat, above)])
    return [[Condition(c.feature, c.above, next(middle)) for c in rule] for rule in rules]


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number of the first rule a row satisfies, from 1; null for none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        satisfied = F.lit(True)
        for condition in rule:
            satisfied = satisfied & condition.column()
        verdict = F.when(satisfied, F.lit(number)).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """Statistics and verdict of every document.

    base_failed marks texts under ten words or with over a fifth of their
    words in repeated windows. kept is false for those and for documents that
    a rule learned from ``labels`` (1 good, 0 bad) rejects. Labels of unknown
    documents and null labels are ignored.
    """
    stats = stored(text_statistics(documents.select(id_col, "text")), "text-statistics")
    truth = labels.where(F.col(quality_col).isNotNull()).groupBy(id_col).agg((F.max(quality_col) == 0).alias("reject"))
    rules = learn_rules(stats.join(truth, id_col), id_col=id_col)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = stats.withColumn("base_failed", base_failed).withColumn("rule", first_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    judged = judge(
        read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "labels", "doc_id", "quality")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
