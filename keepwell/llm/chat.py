"""Formatting conversations as training windows of bounded length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of the template. All begin with "<|", which texts never hold once escaped.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens that one window holds at most, characters counted as one token,
# tokens that the template adds to a turn, and earlier turns repeated as context at most.
WINDOW_TOKENS = 2048
CHARS_PER_TOKEN = 4
TURN_TOKENS = 4
HISTORY_TURNS = 2


def escape(text: Column) -> Column:
    """Puts one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _windows(sizes: Column, budget: int, history: int) -> Column:
    """Cuts turns, given by ``place, tokens, system`` in order, into windows: the places of
    their first context turn, first new turn and last turn, and whether the system turn
    leads them."""
    kind = "struct<context:int,first:int,last:int,system:boolean>"
    start = F.struct(F.expr(f"CAST(array() AS array<{kind}>)").alias("done"), F.expr(f"CAST(NULL AS {kind})").alias("open"), F.lit(0).cast("long").alias("used"))
    head = F.element_at(sizes, 1)

    def add(state: Column, turn: Column) -> Column:
        place, tokens = turn["place"], turn["tokens"]
        led = (place > 1) & head["system"] & (head["tokens"] + tokens <= budget)
        base = tokens + F.when(led, head["tokens"]).otherwise(0)
        begin = F.struct(place.alias("context"), base.alias("used"), F.lit(True).alias("fits"))

        def back(b: Column, i: Column) -> Column:
            at = place - i
            size = F.when((at == 1) & led, 0).otherwise(F.get(sizes, at - 1)["tokens"])
            fits = b["fits"] & (at >= 1) & (b["used"] + size <= budget)
            return F.struct(F.when(fits, at).otherwise(b["context"]).alias("context"), F.when(fits, b["used"] + size).otherwise(b["used"]).alias("used"), F.coalesce(fits, F.lit(False)).alias("fits"))

        context = F.aggregate(F.sequence(F.lit(1), F.lit(history)), begin, back) if history else begin
        window = lambda context, first, system: F.struct(context.alias("context"), first.alias("first"), place.alias("last"), system.alias("system"))
        opened = F.transform(F.array(context), lambda c: F.struct(F.when(state["open"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["open"]))).alias("done"), window(c["context"], place, led).alias("open"), c["used"].alias("used")))[0]
        grown = F.struct(state["done"].alias("done"), window(state["open"]["context"], state["open"]["first"], state["open"]["system"]).alias("open"), (state["used"] + tokens).alias("used"))
        return F.when(state["open"].isNotNull() & (state["used"] + tokens <= budget), grown).otherwise(opened)

    return F.aggregate(sizes, start, add, lambda state: F.concat(state["done"], F.array(state["open"])))


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TURNS) -> DataFrame:
    """Conversations as one or more formatted windows each.

    ``turns`` has ``conv_id, turn, role, text``; NULL roles and texts read as empty, and
    rows that share a turn number are ordered by role and text. Returns ``conv_id,
    window, text, loss, context_turns, fresh_turns``. ``loss`` lists the start (from 0)
    and length, in characters, of what a model is trained on: each assistant text once.

    A window takes turns as long as they fit ``budget`` together with its context: the
    system turn, if the conversation starts with one, and up to ``history`` turns before
    the window, the nearest first, each as far as it fits beside the first new turn. Of
    the context nothing is trained on again. Only a turn that is larger than the budget
    by itself exceeds it, and has a window of its own.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    tokens = (F.ceil(F.length("text") / F.lit(CHARS_PER_TOKEN)) + TURN_TOKENS).cast("long")
    rows = rows.select("*", F.row_number().over(order).alias("place"), tokens.alias("tokens"))
    sizes = rows.select("conv_id", F.struct("place", "tokens", (F.col("role") == "system").alias("system")).alias("turn"))
    sizes = sizes.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("sizes"))
    placed = sizes.select("conv_id", F.posexplode(_windows(F.col("sizes"), budget, history)).alias("window", "w"))
    own = F.sequence(F.col("w.context"), F.col("w.last"))
    places = F.when(F.col("w.system") & (F.col("w.context") > 1), F.concat(F.array(F.lit(1)), own)).otherwise(own)
    placed = placed.select(F.col("conv_id").alias("_conv"), F.col("window").cast("long").alias("window"), F.col("w.first").alias("first"), F.explode(places).alias("_place"))
    copies = rows.join(placed, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")))
    grouped = copies.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", (F.col("place") >= F.col("first")).alias("fresh"), "role", "text"))).alias("turns")
    )
    grouped = grouped.withColumn("fresh_turns", F.size(F.filter("turns", lambda t: t["fresh"])))

    heads = F.transform("turns", lambda t: F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"), (t["fresh"] & (t["role"] == "assistant")).alias("trained")))
    formatted = grouped.select("conv_id", "window", "fresh_turns", (F.size("turns") - F.col("fresh_turns")).alias("context_turns"), heads.alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,length:int>>)").alias("loss"))

    def add(state: Column, part: Column) -> Column:
        body = state["at"] + F.length(part["head"])
        span = F.struct(body.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct((body + F.length(part["body"]) + len(END)).alias("at"), F.when(part["trained"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return formatted.select("conv_id", "window", text.alias("text"), F.aggregate("parts", start, add, lambda s: s["loss"]).alias("loss"), "context_turns", "fresh_turns")


def parse_windows(windows: DataFrame) -> DataFrame:
    """Reads formatted windows back: their fresh turns and the texts under the loss mask,
    both as they were before escaping, added as ``turns`` and ``trained``."""
    pieces = F.slice(F.split("text", END.replace("|", r"\|")), F.col("context_turns") + 1, F.col("fresh_turns"))
    parts = F.transform(pieces, lambda piece: F.split(F.substr(piece, F.lit(len(TURN) + 1)), TEXT.replace("|", r"\|")))
    turns = F.transform(parts, lambda part: F.struct(unescape(part[0]).alias("role"), unescape(part[1]).alias("text")))
    trained = F.transform("loss", lambda span: unescape(F.substr(F.col("text"), span["start"] + 1, span["length"])))
    return windows.withColumns({"turns": turns, "trained": trained})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, all of it read back from its formatted windows: number
    and SHA-256 of its turns (role and text, a line feed after each), length and SHA-256
    of the text under the loss mask, and the characters of all windows."""
    read = parse_windows(windows)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", "window", "fresh_turns", F.length("text").alias("chars"), said.alias("said"), F.array_join("trained", "").alias("trained"))
    whole = read.groupBy("conv_id").agg(
        F.sum("fresh_turns").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"), F.array_sort(F.collect_list(F.struct("window", "said", "trained"))).alias("parts")
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    whole = whole.select("conv_id", "n_turns", "formatted_chars", joined("said").alias("said"), joined("trained").alias("trained"))
    return whole.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"
    )
