"""Format conversations as training windows within a token budget, with the text to learn masked.

Each window is a run of whole turns that fits the budget, chosen on running sums of turn tokens.
It begins with the conversation's system turn, repeats a few earlier turns as context, and then
adds new ones. Only new assistant turns are under the loss mask, so each is learned once.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Inside roles
and texts, a backslash is doubled and ``<|`` becomes ``<\\|``, so a text can never look like a
mark, and the original is read back exactly. All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
BUDGET_TOKENS = 1024
HISTORY_TOKENS = 128


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_tokens(text: Column) -> Column:
    """Words, numbers and single marks: a count of tokens that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"))


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Write conversations as windows of at most `budget` tokens.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, then role and text, nulls first; a null role or text counts as empty. Returns one row
    per window: conv_id, window (from 0), text, new_turns (how many of its last turns are new)
    and loss (start from 1 and length, in characters of `text`, of each new assistant text).
    A turn that alone exceeds the budget gets a window of its own and stays whole. Up to
    `history` tokens of earlier whole turns are repeated, never counted as new.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("body"))
    rows = rows.withColumn("piece", F.concat(F.lit(START), "role", F.lit(SEP), "body", F.lit(END)))
    rows = rows.withColumns({"tokens": count_tokens("piece").cast("long"), "chars": F.length("piece").cast("long")})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    turn = F.struct("place", "role", "body", "piece", "tokens", "token_end", "chars", "char_end")
    talks = (rows.withColumns({"place": F.count("*").over(order), "token_end": F.sum("tokens").over(order),
                               "char_end": F.sum("chars").over(order)})
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    first = F.col("turns")[0]
    lead = F.when(first["role"] == "system", first["tokens"]).otherwise(0)
    talks = talks.withColumns({"lead": lead, "system": first["role"] == "system"})

    # A new window starts at the turn whose tokens no longer fit beside the system turn and history.
    def step(state: Column, t: Column) -> Column:
        room = F.when(F.size(state["starts"]) == 1, F.lit(budget)).otherwise(budget - F.col("lead") - history)
        full = (state["used"] + t["tokens"] > room) & (state["used"] > 0)
        return F.struct(F.when(full, t["tokens"]).otherwise(state["used"] + t["tokens"]).alias("used"),
                        F.when(full, F.concat(state["starts"], F.array(t["place"]))).otherwise(state["starts"]).alias("starts"))

    begin = F.struct(F.lit(0).cast("long").alias("used"), F.array(F.lit(1).cast("long")).alias("starts"))
    talks = talks.withColumn("starts", F.aggregate("turns", begin, step, lambda s: s["starts"]))
    windows = (talks.select("*", F.posexplode("starts").alias("window", "start"))
               .withColumn("stop", F.coalesce(F.get("starts", F.col("window") + 1) - 1, F.size("turns").cast("long"))))
    before = F.get("turns", (F.col("start") - 2).cast("int"))["token_end"]
    repeated = F.size(F.filter("turns", lambda t: (t["place"] < F.col("start")) & (t["place"] > F.when(F.col("system"), 1).otherwise(0))
                                                  & (before - t["token_end"] + t["tokens"] <= history)))
    windows = windows.withColumn("from", (F.col("start") - repeated).cast("int"))
    opens = F.col("system") & (F.col("from") > 1)  # the system turn is written in front
    shown = F.slice("turns", F.col("from"), (F.col("stop") - F.col("from") + 1).cast("int"))
    windows = windows.withColumns({
        "shown": shown, "front": F.when(opens, first["piece"]).otherwise(""),
        "shift": F.when(opens, first["chars"]).otherwise(0) - F.coalesce(F.get("turns", F.col("from") - 2)["char_end"], F.lit(0))})
    learned = F.filter("shown", lambda t: (t["place"] >= F.col("start")) & (t["role"] == "assistant"))
    loss = F.transform(learned, lambda t: F.struct(
        (F.col("shift") + t["char_end"] - t["chars"] + len(START + SEP) + F.length(t["role"]) + 1).cast("int").alias("start"),
        F.length(t["body"]).alias("length")))
    return windows.select("conv_id", "window", F.concat("front", F.array_join(F.transform("shown", lambda t: t["piece"]), "")).alias("text"),
                          (F.col("stop") - F.col("start") + 1).cast("int").alias("new_turns"), loss.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a window, as an array of (role, text)."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    parts = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(F.substring(p, len(START) + 1, F.length(p)), r"<\|im_sep\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and summarise each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn in
    order), loss_chars and loss_sha256 (all text under the loss mask), and formatted_chars.
    """
    new = F.slice("turns", F.size("turns") - F.col("new_turns") + 1, F.col("new_turns"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    parts = windows.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", "window", F.size(new).alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(learned, "").alias("learned"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
    said, learned = (F.array_join(F.col(f"parts.{c}"), "") for c in ("said", "learned"))
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
