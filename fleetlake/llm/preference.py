"""Format pairs of conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """The side's turns in order: by turn number, then role and text; a missing number comes first."""
    turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))


def _rendered(turns: Column, opening: str, closing: str) -> Column:
    """Per turn its header, and its body with the end mark; null roles and texts count as empty."""
    return F.transform(turns, lambda t: F.struct(
        F.format_string(opening, F.coalesce(t.role, F.lit(""))).alias("head"),
        F.concat(F.coalesce(t.text, F.lit("")), F.lit(closing)).alias("body"), t.role.alias("role")))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t.head, t.body)), "")


def _mask(turns: Column, trained_role: str) -> Column:
    """Spans (start, end) in characters of what the model should learn to write."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state.at + F.length(turn.head)
        end = begin + F.length(turn.body)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.role.eqNullSafe(trained_role), F.concat(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state.spans)


def format_preferences(turns: DataFrame, opening: str = "<|%s|>\n", closing: str = "<|end|>\n",
                       trained_role: str = "assistant") -> DataFrame:
    """Turn chosen and rejected conversations into one prompt and two masked completions.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text,
    a row per turn.  The longest common prefix of turns becomes the prompt and
    is rendered once.  Each completion is what follows on its side, with the
    character spans that are trained on: bodies of ``trained_role`` turns and
    their end marks, but not headers or other roles' turns.

    Returns pair_id, prompt_turns, prompt, chosen, chosen_mask, rejected and
    rejected_mask.  Equal conversations, or one that continues the other, give
    an empty completion; a side without rows counts as an empty conversation.
    Turns with the same number are ordered by role and text, and exact
    repeats stay.  Other columns and other sides are ignored.
    """
    sides = (turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id")
             .agg(_turns("chosen").alias("c"), _turns("rejected").alias("r")))
    common = F.least(F.size("c"), F.size("r"))
    differs = F.filter(F.sequence(F.lit(0), common), lambda k: (k == common) | ~F.get("c", k).eqNullSafe(F.get("r", k)))
    cut = sides.withColumn("prompt_turns", differs[0])

    def after(side: str) -> Column:
        return _rendered(F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1))), opening, closing)

    cut = cut.select("pair_id", "prompt_turns", _rendered(F.slice("c", F.lit(1), F.col("prompt_turns")), opening, closing)
                     .alias("p"), after("c").alias("c"), after("r").alias("r"))
    return cut.select("pair_id", "prompt_turns", _joined(F.col("p")).alias("prompt"),
                      _joined(F.col("c")).alias("chosen"), _mask(F.col("c"), trained_role).alias("chosen_mask"),
                      _joined(F.col("r")).alias("rejected"), _mask(F.col("r"), trained_role).alias("rejected_mask"))
