"""Conversations as training windows within a token budget.

The place of a turn is the sum of the tokens before it.  Places are cut into
strides of half the room that a window has for new turns; the turns that begin
in a stride fill a window, which therefore keeps its budget.  A turn longer
than a stride has a window of its own and is never cut; the answer to a long
question joins it there.  Every window starts with the conversation's system
turn.  The last turns before the window are repeated as context, without loss.
Only long turns and long system turns can take a window over its budget.

Turns read ``<|role|>\\n text <|end|>\\n``.  Inside texts, ``\\`` is written as
``\\b`` and ``<|`` as ``<\\p``, so no text can contain a marker.

Only SQL expressions are used.  Sums run in two levels, over blocks of turns
and inside them, so a very long conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TOKENS = 2048
HISTORY_TOKENS = 256
BLOCK_TURNS = 256
MARKUP_TOKENS = 4
LOSS_ROLE = "assistant"
_END = "<|end|>\n"
_NO_ID = -(1 << 63)     # stands for a null conv_id while grouping


def estimated_tokens(text: Column | str) -> Column:
    """A quarter of the UTF-8 bytes, rounded up, plus the markup of a turn."""
    return F.ceil(F.octet_length(text) / 4) + MARKUP_TOKENS


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def _role_marker(role: Column) -> Column:
    name = F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))
    return F.concat(F.lit("<|"), name, F.lit("|>\n"))


def _placed(conversations: DataFrame, tokens: Column | None) -> DataFrame:
    """The turns with ``start``, the tokens before them, and the tokens of the leading system turn."""
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(_NO_ID)).alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.lit(None) if tokens is None else tokens).cast("bigint").alias("tokens")).withColumns({
            "tokens": F.greatest(F.coalesce("tokens", estimated_tokens("text")), F.lit(1)),
            "block": F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(_NO_ID))})
    about = F.struct("turn", "role", "tokens")
    blocks = turns.groupBy("conv", "block").agg(
        F.sum("tokens").alias("sum"), F.min(about).alias("first"), F.max(about).alias("last"))
    so_far = Window.partitionBy("conv").orderBy("block")
    blocks = blocks.select("conv", "block",
                           F.coalesce(F.sum("sum").over(so_far.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("before"),
                           F.first("first").over(so_far).alias("first"), F.lag("last").over(so_far).alias("last"))
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    return turns.join(blocks, ["conv", "block"]).select(
        "conv", "role", "text", "tokens",
        (F.col("before") + F.coalesce(F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0))).alias("start"),
        F.coalesce(F.lag(about).over(inside), "last").alias("previous"),
        F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0).alias("system_tokens"))


def format_conversations(conversations: DataFrame, max_tokens: int = MAX_TOKENS,
                         history_tokens: int = HISTORY_TOKENS, tokens: Column | None = None,
                         learnable_only: bool = False) -> DataFrame:
    """Training windows: ``conv_id``, ``window``, ``text``, ``loss``, ``context_turns``, ``tokens``, ``over_budget``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``tokens`` may count the tokens of a row; the default estimates
    them from its bytes.  ``loss`` lists the start (from 0) and length, in characters
    of ``text``, of the assistant texts to learn from; each is in one window only.
    The first ``context_turns`` turns of a window repeat earlier ones: the system
    turn, and turns that begin at most ``history_tokens`` before the window (fewer
    where a system turn leaves little room).  ``window`` rises along the
    conversation, with gaps.  ``over_budget`` marks windows of more than
    ``max_tokens``.  ``learnable_only`` leaves out windows without anything to learn.

    Null roles and texts count as empty.  Turns with a null number come first;
    turns of one number follow the order of role and text, and repeated rows are
    repeated turns.  Rows without a ``conv_id`` form one conversation.
    """
    # A system turn that leaves no room takes every window over the budget, so it is not counted.
    free = F.lit(max_tokens) - F.col("system_tokens")
    free = F.when(free >= history_tokens, free).otherwise(max_tokens)
    turns = _placed(conversations, tokens).withColumn(
        "history", F.least(F.lit(history_tokens), F.floor(free / 3))).withColumn(
        "stride", F.greatest(F.floor((free - F.col("history")) / 2), F.lit(1)))
    previous, stride = F.col("previous"), F.col("stride")
    place = F.floor(F.col("start") / stride)
    answers_long = ((F.col("role") == LOSS_ROLE) & ~previous["role"].isin(LOSS_ROLE, "system")
                    & (previous["tokens"] > stride))
    own = F.when(answers_long, F.floor((F.col("start") - previous["tokens"]) / stride)).otherwise(place)
    later = F.array(F.when(own < place, place),
                    F.when(F.col("start") >= (place + 1) * stride - F.col("history"), place + 1))
    parts = F.concat(F.array(F.struct(own.alias("part"), F.lit(True).alias("new"))), F.transform(
        F.filter(later, lambda p: p.isNotNull()), lambda p: F.struct(p.alias("part"), F.lit(False).alias("new"))))
    grouped = (turns.select("conv", "stride", "history", "start", "tokens", "role", "text", F.inline(parts))
               .groupBy("conv", "part")
               .agg(F.first("stride").alias("stride"), F.first("history").alias("history"),
                    F.sort_array(F.collect_list(F.struct("start", "tokens", "role", "text", "new"))).alias("turns")))
    # The first long turn of a stride opens a second window.
    long_turns = F.filter("turns", lambda t: t["new"] & (t["tokens"] > stride))
    split = F.coalesce(F.get(long_turns, F.lit(0))["start"], F.lit((1 << 63) - 1))
    fresh = lambda second: F.filter("turns", lambda t: t["new"] & ((t["start"] >= F.col("split")) == second))
    windows = (grouped.withColumn("split", split).select(
        "conv", "part", "history", "turns",
        F.posexplode(F.array(fresh(F.lit(False)), fresh(F.lit(True)))).alias("second", "fresh"))
               .where(F.size("fresh") > 0))
    system = turns.where("start = 0 AND role = 'system'").select(
        "conv", F.struct("start", "tokens", "role", "text", F.lit(False).alias("new")).alias("system"))
    begin = F.col("fresh")[0]["start"]
    history = F.filter("turns", lambda t: (t["start"] < begin) & (t["start"] >= begin - F.col("history")) & (
        F.col("system").isNull() | (t["start"] > 0)))
    head = F.when(F.col("system").isNotNull() & (begin > 0), F.array("system")).otherwise(
        F.slice("turns", F.lit(1), F.lit(0)))

    def rendered(turns: str, fresh: bool) -> Column:
        return F.transform(turns, lambda t: F.struct(
            _role_marker(t["role"]).alias("marker"), escape(t["text"]).alias("text"), t["tokens"].alias("tokens"),
            (F.lit(fresh) & (t["role"] == LOSS_ROLE)).alias("learn")))

    framed = (windows.join(system, "conv", "left").withColumn("context", F.concat(head, history))
              .select("conv", (F.col("part") * 2 + F.col("second")).alias("window"),
                      F.size("context").alias("context_turns"),
                      F.concat(rendered("context", False), rendered("fresh", True)).alias("turns")))
    if learnable_only:
        framed = framed.where(F.exists("turns", lambda t: t["learn"]))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["marker"])
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(_END)).alias("at"),
                        F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["marker"], t["text"], F.lit(_END))), "")
    total = F.aggregate("turns", F.lit(0).cast("bigint"), lambda sum_, t: sum_ + t["tokens"])
    return framed.select(F.when(F.col("conv") != _NO_ID, F.col("conv")).alias("conv_id"), "window",
                         text.alias("text"), F.aggregate("turns", empty, step)["spans"].alias("loss"),
                         "context_turns", total.alias("tokens"), (total > max_tokens).alias("over_budget"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Parse windows back: ``turns`` (role and text of the new turns) and ``learned`` (the texts under the loss)."""
    parts = F.split("text", r"<\|end\|>\n")
    fresh = F.slice(parts, F.col("context_turns") + 1, F.size(parts) - 1 - F.col("context_turns"))
    marker = lambda part: F.substring_index(part, "|>\n", 1)
    turns = F.transform(fresh, lambda part: F.struct(
        unescape(F.substring(marker(part), F.lit(3), F.length(part))).alias("role"),
        unescape(F.substring(part, F.length(marker(part)) + 4, F.length(part))).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["length"])))
    return windows.withColumns({"turns": turns, "learned": learned})


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Checksums of each conversation, read back from its windows, to compare them with their source.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` the texts under the loss, one after the other.  A checksum
    needs the whole conversation in one row.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = read_turns(windows).groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", turns.alias("turns"),
                                             F.array_join("learned", "").alias("learned")))).alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.length(joined("learned")).cast("bigint").alias("loss_chars"),
                        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
