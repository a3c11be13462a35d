"""Preference pairs rendered for training: one prompt, two masked completions.

A preferred and a rejected conversation usually start alike. The turns that
both have in common, from the first on, are rendered once as the prompt; what
is left of each becomes its completion, of which only the assistant's words
are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"
TURN_TYPE = "array<struct<role:string,text:string>>"


def _turns(column: str) -> Column:
    """Turns with empty text for null, a default role, and no marker inside the text."""
    turns = F.coalesce(F.col(column).cast(TURN_TYPE), F.array().cast(TURN_TYPE))
    return F.transform(
        F.filter(turns, lambda t: t.isNotNull()),
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("user")).alias("role"),
            F.replace(F.coalesce(t["text"], F.lit("")), F.lit(OPEN), F.lit("< |")).alias("text"),
        ),
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE), F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(f"{OPEN}end{CLOSE}\n"))), "")


def _trained(turns: Column) -> Column:
    """(start, length) in characters of each assistant text with its end marker."""
    end = len(f"{OPEN}end{CLOSE}")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin, length = state["at"] + F.length(_head(turn)), F.length(turn["text"]) + end
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + length + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, *, id_col: str = "pair_id", chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """One row per pair: prompt, and for both sides a completion and its trained spans.

    ``chosen_col`` and ``rejected_col`` hold turns in order, each with a role and
    a text. Returns the id column, n_prompt_turns, prompt, chosen,
    chosen_trained, rejected and rejected_trained. Null turns are skipped; a null
    role counts as the user's, a null text as empty; null conversations have no
    turns. Two equal conversations have no completion left. Repeated rows stay.
    """
    turns = pairs.select(F.col(id_col), _turns(chosen_col).alias("c"), _turns(rejected_col).alias("r"))
    differ = F.filter(
        F.transform(F.col("c"), lambda turn, i: F.when(turn.eqNullSafe(F.get("r", i)), F.size("c")).otherwise(i)),
        lambda i: i < F.size("c"),
    )
    common = turns.withColumn("n_prompt_turns", F.coalesce(F.array_min(differ), F.size("c")))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_prompt_turns") + 1, F.greatest(F.size(side) - F.col("n_prompt_turns"), F.lit(0)))

    parts = common.select(
        id_col, "n_prompt_turns", F.slice("c", F.lit(1), F.col("n_prompt_turns")).alias("p"), rest("c").alias("c"), rest("r").alias("r")
    )
    return parts.select(
        id_col,
        "n_prompt_turns",
        _rendered(F.col("p")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"),
        _trained(F.col("c")).alias("chosen_trained"),
        _rendered(F.col("r")).alias("rejected"),
        _trained(F.col("r")).alias("rejected_trained"),
    )
