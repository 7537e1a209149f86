"""Formats conversations into training windows of bounded length.

A conversation's turns are cut by the running sum of their tokens: a turn that lies within one
``budget`` cell shares that cell's window, a turn that crosses a border gets a window of its own. So
no window has more than ``budget`` new tokens, unless a single turn is longer. Each window starts
with the system turn and up to ``history`` tokens of the turns before it, and if it opens with an answer, with
the turn that is answered, however long. These repeats never count as targets, so every assistant text is
learned exactly once.

Control strings inside texts are escaped with a backslash (``<|`` becomes ``<\\|``), and every
existing backslash run in that place grows by one, so the escape can be undone.

Defined results: turns are ordered by turn, then role, then text, and repeated rows are all kept; a
null role or text is empty; null ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
TURN_TOKENS = 4
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending), ``formatted``, ``repeated`` (how many
    turns at its start were shown before) and ``loss``, the spans of ``formatted`` to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")) + TURN_TOKENS)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "*",
        F.sum("tokens").over(so_far).alias("end"),
        F.row_number().over(in_order).alias("position"),
        F.sum((F.col("role") == "system").cast("int")).over(so_far).alias("systems"),
    ).withColumn("start", F.col("end") - F.col("tokens"))
    cell = F.floor(F.col("start") / budget)
    crosses = F.floor((F.col("end") - 1) / budget) > cell
    placed = placed.withColumns(
        {"window": 2 * cell + crosses.cast("int"), "leads": (F.col("role") == "system") & (F.col("systems") == 1)}
    )
    by_start = Window.partitionBy("conv_id").orderBy("start")
    placed = placed.withColumn("opens", F.col("window") != F.coalesce(F.lag("window").over(by_start), F.lit(-1)))
    soon = by_start.rangeBetween(1, history)
    by_place = Window.partitionBy("conv_id").orderBy("position")
    answered = F.when(F.lead("opens").over(by_place) & (F.lead("role").over(by_place) == "assistant"), F.array(F.lead("window").over(by_place)))
    placed = placed.withColumn("soon", F.collect_list(F.when(F.col("opens"), F.col("window"))).over(soon)).withColumn("answered", answered)
    placed = placed.withColumn("later", F.array_union("soon", F.coalesce("answered", F.array().cast("array<bigint>"))))

    turn = ("position", "role", "text")
    own = placed.select("conv_id", "window", *turn, F.lit(False).alias("again"))
    recent = placed.where(~F.col("leads")).select("conv_id", F.explode("later").alias("window"), *turn, F.lit(True).alias("again"))
    openings = placed.where("opens").select(F.col("conv_id").alias("conv"), F.col("window").alias("opened"), F.col("position").alias("first"))
    system = placed.where("leads").join(openings, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("position") < F.col("first")))
    system = system.select("conv_id", F.col("opened").alias("window"), *turn, F.lit(True).alias("again"))

    piece = F.struct(
        "position",
        "again",
        F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        (~F.col("again") & (F.col("role") == "assistant")).alias("target"),
    )
    windows = own.unionByName(recent).unionByName(system).groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(piece)).alias("t"))
    spans = F.aggregate(
        "t",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(
                t["target"],
                F.array_append(
                    done["spans"], F.struct((done["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("t", lambda t: t["again"])).alias("repeated"),
        spans.alias("loss"),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say when read back: its turns and the text under the loss mask."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn_text(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.url_decode(F.substring(head, F.lit(len(START) + 1), F.length(head)))
        return F.concat(role, F.lit("\n"), unescape(F.substring(piece, F.length(head) + 2, F.length(piece))), F.lit("\n"))

    learned = F.transform("loss", lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"])))
    read = windows.select(
        "conv_id",
        F.struct(
            "window", F.array_join(F.transform(new, turn_text), "").alias("turns"), F.array_join(learned, "").alias("loss")
        ).alias("w"),
        F.size(new).alias("n"),
        F.length("formatted").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars")
    )
    learned_text = F.array_join("w.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
        F.length(learned_text).cast("long").alias("loss_chars"),
        F.sha2(learned_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
