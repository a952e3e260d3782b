"""Training text for preference learning from pairs of conversations.

Only DataFrame functions are used.  Turns stay rows throughout: a pair is never
gathered into one value, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
LAST = (1 << 63) - 1  # where turns without a number stand


def _turns(side: str, rows: DataFrame, pair_col: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.where(F.col(pair_col).isNotNull()).select(
        F.col(pair_col).alias("pair_id"), F.lit(side).alias("part"), F.coalesce("turn", F.lit(LAST)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def _differs() -> Column:
    """Whether the two sides hold other rows at a turn, in any order."""
    def of(side, value):
        return F.sum(F.when(F.col("part") == side, value).otherwise(0))

    values = [F.lit(1), F.xxhash64("role", "text").cast("decimal(20,0)"), F.xxhash64("text", "role").cast("decimal(20,0)")]
    same = [of("chosen", v) == of("rejected", v) for v in values]
    return ~(same[0] & same[1] & same[2])


def preference_turns(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """Render pairs of conversations as one prompt and two completions.

    Both inputs hold a pair id, ``turn``, ``role`` and ``text``.  The prompt is
    the longest run of first turns that both conversations share; the rest of
    each is its completion.  One row per rendered turn:

    ``pair_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``role``,
    ``header`` and ``body`` (on end they are the turn's text; a part's text is
    its turns in order), ``trained`` (whether the loss counts ``body``: answers
    of the assistant in a completion; headers never count), and ``has_choice``
    (false if the conversations are the same, which leaves only a prompt).

    Marks inside a text are escaped, so it cannot open a turn.  Null texts and
    roles are empty; turns without a number come last; repeated rows stay;
    rows without a pair id belong to no pair and are left out.  A pair that
    one input lacks has an empty prompt.
    """
    turns = _turns("chosen", chosen, pair_col).unionByName(_turns("rejected", rejected, pair_col))
    forks = (
        turns.groupBy("pair_id", "turn").agg(_differs().alias("differs"))
        .groupBy("pair_id").agg(F.min(F.when(F.col("differs"), F.col("turn"))).alias("fork"))
    )
    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    kept = turns.join(forks, "pair_id").where(~shared | (F.col("part") == "chosen"))
    part = F.when(shared, "prompt").otherwise(F.col("part"))
    safe = F.replace(F.col("text"), F.lit(OPEN), F.lit("<\\|"))
    role = F.replace(F.replace(F.col("role"), F.lit(OPEN), F.lit("<\\|")), F.lit(CLOSE), F.lit("\\|>"))
    return kept.select(
        "pair_id", part.alias("part"), "turn", "role",
        F.concat(F.lit(OPEN), role, F.lit(CLOSE + "\n")).alias("header"),
        F.concat(safe, F.lit(END)).alias("body"),
        ((part != "prompt") & (F.col("role") == TRAINED_ROLE)).alias("trained"),
        F.col("fork").isNotNull().alias("has_choice"),
    )
