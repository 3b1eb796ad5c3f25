"""Chat transcripts for training from reply trees, with reversible escapes and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Openings of control strings of this and other chat templates: <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_OPENING = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, one more where there are some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _OPENING, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _OPENING, r"$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of reply trees, as (tree, leaf, path of message ids from the root).

    ``messages`` has tree, message and parent. Each round joins the paths to
    the paths that end where they begin, so their length doubles and a thread of
    n turns takes log2(n) rounds. Only ids travel; each round is checkpointed. A reply
    to an unknown message starts a path. Replies in a circle have no leaf or no
    root and are left out.
    """
    nodes = messages.select("tree", "message", "parent").dropDuplicates(["tree", "message"])
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("_known"))
    steps = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", F.col("message").alias("leaf"), F.when(F.col("_known"), F.col("parent")).alias("above"), F.array("message").alias("path")
    ).checkpoint()
    replied = steps.filter("above is not null").select("tree", F.col("above").alias("leaf")).distinct()
    unfinished = steps.filter("above is not null").count()
    while unfinished:
        upper = steps.select("tree", F.col("leaf").alias("above"), F.col("above").alias("_above"), F.col("path").alias("_path"))
        steps = steps.join(upper, ["tree", "above"], "left").select(
            "tree", "leaf", F.col("_above").alias("above"), F.concat(F.coalesce("_path", F.array().cast("array<long>")), "path").alias("path")
        ).checkpoint()
        left = steps.filter("above is not null").count()
        if left == unfinished:
            steps = steps.filter("above is null")
            break
        unfinished = left
    return steps.join(replied, ["tree", "leaf"], "left_anti").select("tree", "leaf", "path")


def format_chats(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Format the best ``branches`` paths of each reply tree as one conversation each.

    ``messages`` has tree, message, parent (null at a root), role, text and score.
    Paths are ranked by mean score, then by length and leaf. Each turn becomes
    ``<|turn|>role<|text|>text<|end|>``, with control strings inside roles and texts
    escaped. A null role or text is empty; of repeated messages one is used.

    Returns tree, leaf, formatted and loss: start (from 1) and length, in code
    points, of each text of ``learned_role``.
    """
    turns = messages.dropDuplicates(["tree", "message"]).select(
        "tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score"
    )
    placed = reply_paths(messages).select("tree", "leaf", F.posexplode("path").alias("place", "message")).join(turns, ["tree", "message"])
    told = placed.groupBy("tree", "leaf").agg(
        F.avg("score").alias("_score"), F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("_turns")
    )
    best = Window.partitionBy("tree").orderBy(F.col("_score").desc_nulls_last(), F.size("_turns").desc(), "leaf")
    chosen = told.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= branches)

    pieces = F.transform(
        "_turns",
        lambda t: F.struct(
            (t["role"] == learned_role).alias("learned"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    chosen = chosen.withColumn("_pieces", pieces)
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    loss = F.aggregate(
        "_pieces",
        start,
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(
                p["learned"],
                F.concat(seen["loss"], F.array(F.struct((seen["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))),
            ).otherwise(seen["loss"]).alias("loss"),
        ),
        lambda seen: seen["loss"],
    )
    formatted = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return chosen.select("tree", "leaf", formatted.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(TURN) + 1, F.length(p)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations whose turns answer one another in order, and describe what the output says.

    ``conversations`` has conv_id, turn, role and text. Returns conv_id, n_turns,
    turns_sha256 (role, newline, text and newline of each turn), loss_chars, loss_sha256 and
    formatted_chars, all read back from the formatted conversation. Every row is a turn of
    its own: rows without a turn number come first, and rows that share one follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.withColumn("message", F.row_number().over(order).cast("long"))
    threads = numbered.select(
        F.col("conv_id").alias("tree"), "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role", "text", F.lit(1.0).alias("score"),
    )
    chats = format_chats(threads)
    turns, learned = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))
    read = chats.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), learned.alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
