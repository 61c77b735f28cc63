"""Chat transcripts as training windows: turn-aligned, within a token budget, each reply trained on once.

A conversation that exceeds the budget becomes several windows. Prefix sums of
the turns' tokens assign every turn to one: the sums are cut into equal shares,
turns inside a share form a window, and a turn that crosses into the next share
forms its own. Each later window opens with the leading system turns and the
last turns of the window before it, as far as the history allowance goes. Only
assistant texts in a window's own turns are under the loss mask, so that
nothing is learnt twice.

Defined results for odd input: a null text or role counts as empty; rows without
a turn number come first; rows equal in their turn number are ordered by role
and text; repeated rows are repeated turns; a turn longer than the budget stays
whole in a window of its own; an empty table gives no window. Other columns of
the input are ignored, whatever their names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that a tokenizer or a prompt template may read as control marks.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(mark[1:]) for mark in CONTROLS)


def escaped(text: Column) -> Column:
    """Break every control string by a backslash after its first character; one more where some stand already."""
    return F.regexp_replace(text, rf"(?<=[<\[])(?=\\*(?:{_TAILS}))", r"\\")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, rf"(?<=[<\[])\\(?=\\*(?:{_TAILS}))", "")


def turn_tokens(text: Column) -> Column:
    """A turn's length: words and single punctuation marks, plus three for the marks around it."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 3


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: conv_id, window, context, body, loss_spans, n_turns, n_tokens.

    A model reads ``context`` (repeated turns) followed by ``body`` (the
    window's own turns). ``loss_spans`` holds the start and length, in
    characters of ``body``, of each text to learn from. ``history`` bounds the
    tokens of repeated turns besides the system's.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    head, marked = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)), escaped(F.col("text"))
    turns = turns.select("*", turn_tokens(F.col("text")).cast("long").alias("tokens"),
                         F.length(head).alias("n_head"), F.length(marked).alias("n_text"),
                         F.concat(head, marked, F.lit(END)).alias("chunk"))

    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select("*", F.row_number().over(ordered).alias("place"),
                         (F.sum((F.col("role") != "system").cast("int")).over(so_far) == 0).alias("leads"))
    own = F.when(~F.col("leads"), F.col("tokens")).otherwise(0)
    turns = turns.select("*", F.sum(own).over(so_far).alias("upto"),
                         F.sum(F.when(F.col("leads"), F.col("tokens")).otherwise(0)).over(whole).alias("fixed"))
    share = F.greatest(F.lit(budget - history) - F.col("fixed"), F.lit(1))
    first = F.floor((F.col("upto") - F.col("tokens")) / share)
    crosses = (F.floor((F.col("upto") - 1) / share) != first).cast("int")
    turns = turns.withColumn("part", F.when(F.col("leads"), F.lit(-1)).otherwise(2 * first + crosses))

    # The system's turns open the first window; they have no window of their own unless nothing follows.
    turns = turns.withColumn("part", F.when(
        F.col("leads"), F.coalesce(F.min(F.when(~F.col("leads"), F.col("part"))).over(whole), F.lit(0)))
        .otherwise(F.col("part")))
    inside = Window.partitionBy("conv_id", "part")
    before = F.sum(F.length("chunk")).over(inside.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    turns = turns.select("*", (before - F.length("chunk") + F.col("n_head")).cast("int").alias("at"),
                         (F.max("upto").over(inside) - F.col("upto") + F.col("tokens") <= history).alias("recent"))

    def joined(condition: Column | None = None) -> Column:
        piece = F.struct("place", "chunk")
        return F.array_join(F.sort_array(F.collect_list(
            piece if condition is None else F.when(condition, piece)))["chunk"], "")

    learnt = F.when((F.col("role") == "assistant"), F.struct(F.col("at").alias("start"), F.col("n_text").alias("length")))
    windows = turns.groupBy("conv_id", "part").agg(
        joined().alias("body"), joined(F.col("leads")).alias("system"),
        joined(F.col("recent") & ~F.col("leads")).alias("tail"), F.sort_array(F.collect_list(learnt)).alias("loss_spans"),
        F.count("*").alias("n_turns"), F.sum("tokens").alias("n_tokens"))
    by_part = whole.orderBy("part")
    number = F.row_number().over(by_part) - 1
    context = F.when(number > 0, F.concat(F.first("system").over(by_part), F.lag("tail").over(by_part)))
    return windows.select("conv_id", number.alias("window"), F.coalesce(context, F.lit("")).alias("context"),
                          "body", "loss_spans", "n_turns", "n_tokens")


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from stored windows: conv_id, turns (role, text), loss_text, formatted_chars."""
    chunks = F.filter(F.split("body", re.escape(END)), lambda c: c != "")
    mark = re.escape(TEXT)
    turns = F.transform(chunks, lambda c: F.struct(
        unescaped(F.substring(F.get(F.split(c, mark), F.lit(0)), len(TURN) + 1, 2 ** 31 - 1)).alias("role"),
        unescaped(F.get(F.split(c, mark), F.lit(1))).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescaped(F.col("body").substr(s["start"] + 1, s["length"])))
    read = windows.select("conv_id", F.struct(
        "window", turns.alias("turns"), F.array_join(loss, "").alias("loss")).alias("w"),
        (F.length("context") + F.length("body")).cast("long").alias("chars"))
    chats = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"),
                                        F.sum("chars").alias("formatted_chars"))
    return chats.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.loss", "").alias("loss_text"),
                        "formatted_chars")


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its stored windows give back: turn count, and digests of all turns and of the learnt text."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_windows(windows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
