"""Turn conversations into training examples, one for each assistant turn. Built-in functions only.

A turn is written as `<|start|>role<|message|>text<|end|>`. Where a role or a text holds one of the
`CONTROL_STRINGS`, a backslash is put after that string's first character, and one more if it has backslashes there
already. So no text can pose as a marker, other text is left alone, and taking one backslash out restores it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# The template's own markers, and those of other common templates that a tokenizer may read as special tokens.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

# The examples of a longer conversation are dealt out to the tasks in parts of this many turns.
TURNS_PER_PART = 64


def escape(text: Column) -> Column:
    """Defuse the control strings in a text."""
    return F.regexp_replace(text, _control_pattern(""), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"(?={_control_pattern(r'\\')})(.)\\", "$1")


def build_prefix_target_examples(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """One example per turn of the trained role: all turns before it as context, and only that reply under the loss.

    Args:
        turns: Rows with `conv_id`, `turn`, `role` and `text`. Other columns are ignored. A conversation is ordered
            by turn, null last, and ties by role and text. Repeated rows are repeated turns, a null role or text
            is empty, and the rows with a null `conv_id` are one conversation.
        keep_unanswered: Give a conversation that does not end with a reply one more example, which holds all of it
            and trains nothing, so that no turn is lost.

    Returns:
        `conv_id`; `n_turns`, the number of turns in the example; its `text`; and `loss_start` and `loss_end`, the
        code point offsets of the reply's text, from 0 and with the end excluded.

    The last example is the whole conversation in one string, so each conversation must fit in a task's memory.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
            )
        )
    )
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    count = F.size("turns")

    short = conversations.filter(count <= TURNS_PER_PART).select(
        "conv_id", F.lit(0).alias("first"), count.alias("count"), "turns"
    )
    firsts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(TURNS_PER_PART)))
    parts = (
        conversations.filter(count > TURNS_PER_PART)
        .select("conv_id", firsts.alias("first"), count.alias("count"), "turns")
        .withColumn("turns", F.slice("turns", 1, F.col("first") + TURNS_PER_PART))
        .repartition("conv_id", "first")
    )
    return _expand_to_examples(short.union(parts), trained_role, keep_unanswered)


def parse_turns(example: Column) -> Column:
    """The turns of an example's text, as an array of `role` and `text` in their original form."""
    turns = F.split(example, re.escape(END))

    def parse(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, MESSAGE, 1), F.lit(len(START) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, MESSAGE, -1)).alias("text"),
        )

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse)


def extract_target_text(
    example: Column, loss_start: Column, loss_end: Column
) -> Column:
    """What lies under an example's loss mask, in its original form."""
    return unescape(F.substr(example, loss_start + 1, loss_end - loss_start))


def _control_pattern(then: str) -> str:
    """Matches the first character of a control string that goes on with `then` and any backslashes before its rest."""
    rests: dict[str, list[str]] = {}
    for control in CONTROL_STRINGS:
        rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
    return "|".join(
        rf"{first}(?={then}\\*(?:{'|'.join(rest)}))" for first, rest in rests.items()
    )


def _expand_to_examples(
    parts: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """The examples that end at or after turn `first` of each part, whose `turns` run from the conversation's start."""

    def render(turn: Column) -> Column:
        return F.concat(
            F.lit(START),
            escape(turn["role"]),
            F.lit(MESSAGE),
            escape(turn["text"]),
            F.lit(END),
        )

    def ending(turn: Column, place: Column) -> Column:
        return F.struct(
            (place + 1).alias("n_turns"),
            (turn["role"] == trained_role).alias("trained"),
        )

    def wanted(end: Column) -> Column:
        is_last = end["n_turns"] == F.col("count")
        return (end["n_turns"] > F.col("first")) & (
            end["trained"] | (is_last & F.lit(keep_unanswered))
        )

    endings = F.filter(F.transform("turns", ending), wanted)
    rendered = parts.select(
        "conv_id",
        F.transform("turns", render).alias("rendered"),
        endings.alias("endings"),
    )
    reply = F.substring_index(F.element_at("rendered", F.col("n_turns")), MESSAGE, -1)
    examples = rendered.select("conv_id", "rendered", F.inline("endings")).select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.array_join(F.slice("rendered", 1, F.col("n_turns")), "").alias("text"),
        F.when(F.col("trained"), F.length(reply) - len(END))
        .otherwise(0)
        .alias("reply_length"),
    )
    loss_end = (F.length("text") - len(END)).cast("long")
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - F.col("reply_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
