"""Chat training windows within a token budget.

Prefix sums of the turns' tokens place every turn on the axis of its conversation.  Cutting that axis
into equal cells gives spans of whole turns, found for each turn alone, so a conversation of any length
is spread over the cluster.  A window holds the system turn, the last turns before its span as context,
and the span.  Only the assistant turns of the span carry loss: each is learnt once.

Turns look like ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts a backslash is put after the
first character of every control string, this template's and those of common chat models, which
``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infosets.llm.columns import written

CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
TURN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
TOKENS = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
# Tokens of a turn's own marks and role.
MARKS = 4


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless; ``unescape`` gives the text back exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``tokens``, their position ``at`` and the ``start`` of their tokens in the conversation.

    Turns are ordered by ``turn`` (null first), then by role and text.  Range partitions are summed on their own
    and shifted by the sums before them, so that a long conversation needs no single task.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    clean = (clean.withColumn("tie", F.xxhash64("role", "text"))
             .withColumn("tokens", F.regexp_count("text", F.lit(TOKENS)).cast("long") + MARKS))
    parts = written(clean.repartitionByRange("conv_id", "turn", "tie").withColumn("part", F.spark_partition_id()))
    sums = parts.groupBy("conv_id", "part").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("conv_id").alias("c"), F.col("part").alias("p"),
                       F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
                       F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns_before"))
    own = Window.partitionBy("conv_id", "part").orderBy("turn", "tie").rowsBetween(Window.unboundedPreceding, 0)
    here = parts.withColumn("sum", F.sum("tokens").over(own)).withColumn("nth", F.count("*").over(own))
    return (here.join(sums, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
            .select("conv_id", "role", "text", "tokens", (F.col("turns_before") + F.col("nth") - 1).alias("at"),
                    (F.col("tokens_before") + F.col("sum") - F.col("tokens")).alias("start")))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) as training windows of at most ``budget`` tokens.

    Returns per window: ``conv_id``, ``first_turn`` (0-based position of its first new turn), ``text``,
    ``new_from`` (where the new turns start in ``text``), ``loss`` (spans ``start, end`` in code points, end
    exclusive) and ``tokens``.  Every turn is new in exactly one window.  A turn or a system turn that exceeds the
    budget by itself is kept whole in a longer window.  Null roles and texts count as empty, rows that repeat are
    turns of their own, and other columns are ignored.
    """
    placed = written(placed_turns(turns))
    system = written(placed.where("at = 0 and role = 'system'")
                     .select(F.col("conv_id").alias("system_id"), F.col("text").alias("system_text"),
                             F.col("tokens").alias("system_tokens")))
    lengths = system.select(F.col("system_id").alias("c"), "system_tokens")
    placed = placed.join(lengths, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(history))
    cell = F.floor(F.col("start") / F.col("room"))
    across = F.floor((F.col("start") + F.col("tokens") - 1) / F.col("room")) > cell
    placed = placed.withColumn("room", room).withColumn("cell", cell).withColumn("across", across)
    # Turns within a cell share a span and one across a border has its own.  The spans that start in the
    # next ``history`` tokens may want the turn as context; whether they do shows when they are put together.
    span = F.struct(F.col("cell").alias("cell"), F.col("across").alias("across"), F.lit(True).alias("new"))
    later = [F.struct((F.col("cell") + step).alias("cell"), F.lit(across_).alias("across"), F.lit(False).alias("new"))
             for step, across_ in ((0, True), (1, False), (1, True))]
    near = F.filter(F.array(*later), lambda s: ((s.cell > F.col("cell")) | ~F.col("across"))
                    & (s.cell * F.col("room") <= F.col("start") + history))
    near = F.filter(near, lambda s: F.col("tokens") <= history)
    copies = placed.withColumn("span", F.explode(F.concat(F.array(span), near)))
    turn = F.struct("at", "start", F.col("span.new").alias("new"), "role", "text", "tokens")
    spans = (copies.groupBy("conv_id", "span.cell", "span.across").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("first", F.get(F.filter("turns", lambda t: t.new), F.lit(0))).where("first is not null"))
    spans = spans.join(system, F.col("conv_id").eqNullSafe(F.col("system_id")), "left")
    total = lambda ps, f: F.aggregate(ps, F.lit(0).cast("long"), lambda a, p: a + f(p))
    taken = total(F.filter("turns", lambda t: t.new), lambda t: t.tokens) + F.coalesce("system_tokens", F.lit(0))
    kept = F.filter("turns", lambda t: t.new | ((t.at < F.col("first.at")) & (t.at >= F.col("system_turns"))
                                                & (t.start >= F.col("first.start") - F.col("context"))))
    head = F.when((F.col("system_turns") == 1) & (F.col("first.at") > 0), F.array(F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("start"), F.lit(False).alias("new"),
        F.lit("system").alias("role"), F.col("system_text").alias("text"), F.col("system_tokens").alias("tokens"))))
    spans = (spans.withColumn("system_turns", F.col("system_tokens").isNotNull().cast("int"))
             .withColumn("context", F.greatest(F.least(F.lit(history), F.lit(budget) - taken), F.lit(0)))
             .withColumn("turns", F.when(head.isNotNull(), F.concat(head, kept)).otherwise(kept)))
    parts = F.transform("turns", lambda t: F.struct(
        t.new.alias("new"), (t.new & (t.role == "assistant")).alias("learn"), t.tokens.alias("tokens"),
        F.concat(F.lit("<|turn|>"), escape(t.role), F.lit("<|text|>")).alias("head"), escape(t.text).alias("text")))
    spans = spans.select("conv_id", F.col("first.at").alias("first_turn"), parts.alias("parts"))
    size = lambda p: F.length(p.head) + F.length(p.text) + len("<|end|>")
    loss = F.transform("parts", lambda p, i: F.struct(
        p.learn.alias("learn"), (total(F.slice("parts", 1, i), size) + F.length(p.head)).alias("start"),
        F.length(p.text).alias("length")))
    return spans.select(
        "conv_id", "first_turn",
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit("<|end|>"))), "").alias("text"),
        total(F.filter("parts", lambda p: ~p.new), size).alias("new_from"),
        F.transform(F.filter(loss, lambda s: s.learn), lambda s: F.struct(
            s.start.alias("start"), (s.start + s.length).alias("end"))).alias("loss"),
        total(F.col("parts"), lambda p: p.tokens).alias("tokens"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digest what the windows teach of each conversation, read from the formatted text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars`` and
    ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``.  A digest needs its conversation in
    one row, the only step that does.
    """
    new = F.expr("substring(text, cast(new_from + 1 as int), length(text))")
    roles, texts = (F.regexp_extract_all(new, F.lit(TURN), F.lit(i)) for i in (1, 2))
    said = F.zip_with(roles, texts, lambda r, t: F.concat(unescape(r), F.lit("\n"), unescape(t), F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescape(F.substring(
        F.col("text"), (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    read = windows.select("conv_id", "first_turn", F.size(roles).alias("n"), F.array_join(said, "").alias("said"),
                          F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars"))
    whole = (read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first_turn", "said", "learnt"))).alias("w"),
                                         F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars")))
    said, learnt = F.array_join("w.said", ""), F.array_join("w.learnt", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        "formatted_chars")
