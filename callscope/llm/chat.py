"""Turn conversations into training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template: <turn><role>ROLE</role>TEXT</turn>, one turn per line.
OPEN, ROLE_END, CLOSE = "<turn><role>", "</role>", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without ``<``, so that it can't hold a mark of the template; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def chat_examples(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    target_role: str = "assistant",
) -> DataFrame:
    """One training example for each turn of ``target_role``, with all earlier turns before it.

    Returns ``conv_id, example, text, loss_start, loss_end``: the formatted
    text and the span (code points, end exclusive) of the reply, the only part
    to train on.  ``example`` is the 1-based place of the last turn that the
    example holds.  A conversation whose last turn isn't a reply gives one
    more example with an empty span, so that every turn is in the output.

    NULL texts and roles count as empty.  Turns with equal or NULL numbers are
    ordered by role and text, NULL numbers last; repeated rows are turns of
    their own.  One conversation is one value, as its last example holds all of it.
    """
    said = F.struct(
        F.col(turn).isNull().alias("unnumbered"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    conversations = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(said)).alias("_turns"))
    heads = F.transform("_turns", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(ROLE_END)))
    bodies = F.transform("_turns", lambda t: escape(t["text"]))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("_turns")),
        lambda i: (F.element_at("_turns", i)["role"] == target_role) | (i == F.size("_turns")),
    )
    lines = F.zip_with("_heads", "_bodies", lambda h, b: F.concat(h, b, F.lit(CLOSE)))
    context = F.concat(F.array_join(F.slice("_lines", F.lit(1), F.col("example") - 1), ""), F.element_at("_heads", F.col("example")))
    return (
        conversations.select("conv_id", "_turns", heads.alias("_heads"), bodies.alias("_bodies"))
        .select("*", lines.alias("_lines"), F.explode(ends).alias("example"))
        .select(
            "conv_id",
            "example",
            context.alias("_context"),
            F.element_at("_bodies", F.col("example")).alias("_reply"),
            (F.element_at("_turns", F.col("example"))["role"] == target_role).alias("_trained"),
        )
        .select(
            "conv_id",
            "example",
            F.concat("_context", "_reply", F.lit(CLOSE)).alias("text"),
            F.length("_context").cast("long").alias("loss_start"),
            (F.length("_context") + F.when(F.col("_trained"), F.length("_reply")).otherwise(0)).cast("long").alias("loss_end"),
        )
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read examples back: ``conv_id, turns (array of role and text), trained, formatted_chars``.

    ``trained`` is all text under the loss spans in order, unescaped, and
    ``formatted_chars`` the length of all examples of the conversation.
    """
    masked = F.substring(F.col("text"), F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    parts = F.transform(
        F.filter(F.split("_longest", CLOSE), lambda line: line != ""),
        lambda line: F.split(F.replace(line, F.lit(OPEN), F.lit("")), ROLE_END),
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("_longest"),
            F.array_sort(F.collect_list(F.struct("example", masked.alias("reply")))).alias("_replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.transform(
                parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text"))
            ).alias("turns"),
            F.array_join(F.transform("_replies", lambda r: unescape(r["reply"])), "").alias("trained"),
            "formatted_chars",
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their examples, to check a formatted corpus.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_examples(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
