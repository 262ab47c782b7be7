"""Preference pairs rendered for training: one shared prompt, two completions with loss masks.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands around each turn, and the role whose words are learned.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with ``turns``: its (role, text) in order of turn, then role and text on a tie.

    Turns without a conv_id make up one conversation with a NULL id.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn.role, F.lit("unknown")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(TURN_END))


def _completion(turns: Column, shared: Column) -> Column:
    """Segments (text, learned) of the turns after the shared ones; their texts joined are what the model reads."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(
        F.transform(
            rest,
            lambda t: F.array(
                F.struct(_head(t).alias("text"), F.lit(False).alias("learned")),
                F.struct(_body(t).alias("text"), F.coalesce(t.role == LEARNED_ROLE, F.lit(False)).alias("learned")),
            ),
        )
    )


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``shared_turns``, ``prompt``, ``chosen_parts`` and ``rejected_parts`` in place of the two conversations.

    The conversations are arrays of (role, text). Turns that both start with,
    equal in role and text, are rendered once as the prompt; what follows is
    rendered for each side with a mask that marks the words to learn. Equal
    conversations have no parts, different first turns give an empty prompt,
    and a NULL conversation counts as one without turns. Input columns that
    have the name of a new one are replaced.
    """
    none = F.array().cast(pairs.schema[chosen].dataType)
    out = pairs.withColumn("_a", F.coalesce(F.col(chosen), none)).withColumn("_b", F.coalesce(F.col(rejected), none)).drop(chosen, rejected)
    differ = F.transform(F.arrays_zip("_a", "_b"), lambda x, i: F.when(~x._a.eqNullSafe(x._b), i))
    out = out.withColumn("shared_turns", F.coalesce(F.array_min(differ), F.size("_a")))
    prompt = F.array_join(F.transform(F.slice("_a", 1, F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t))), "")
    return (
        out.withColumn("prompt", prompt)
        .withColumn("chosen_parts", _completion(F.col("_a"), F.col("shared_turns")))
        .withColumn("rejected_parts", _completion(F.col("_b"), F.col("shared_turns")))
        .drop("_a", "_b")
    )
