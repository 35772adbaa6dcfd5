"""Reply trees turned into conversations for training, with a reversible template.

Every message names the message it answers.  Self-joins climb from each
message towards the first one: every round doubles the distance, so a
thread of n messages takes log2(n) rounds, and a row never holds more than
one step.  Paths are ranked by the sum of their messages' scores; further
joins over the same steps list the messages of the chosen ones, and each
path is written as one text.

A message whose parent is missing starts a thread, and a circle of replies
starts at its smallest message id.  Of repeated message ids, the first by role and
text counts.  Null roles, texts and scores are empty or zero.  Equal
scores are ranked by message id.

The template marks the start of a turn, the start of its text and its end
with ``<|...|>``.  In roles and texts, every ``<|``, also one with
backslashes between its characters, gets one more backslash, so no content
can look like a mark, and taking one backslash away restores it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.words import text_of
from linkrank.session import fresh_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _climb(links: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Steps up the threads, and the rows that never reach a first message.

    ``links`` has tree, node, up, score and least.  Step k holds a row for
    every message that still had a way to go after 2^k - 1 messages: ``up``
    is the message 2^k above it, or null if the thread starts before that;
    score and least are the sum of scores and the smallest id on the way.
    """
    spark, steps, before = links.sparkSession, [_stored(links, f"{folder}/0")], -1
    while True:
        left = steps[-1].where("up is not null")
        count = left.count()
        # Each step some thread ends, unless all that is left runs in circles.
        if not count or (count == before and 1 << len(steps) - 1 >= count):
            return steps, left
        before = count
        ended = spark.read.schema(links.schema).parquet(*[f"{folder}/{k}" for k in range(len(steps))]).where("up is null")
        above = ended.unionByName(left).select(
            "tree", F.col("node").alias("up"), F.struct("up", "score", "least").alias("above")
        )
        further = left.join(above, ["tree", "up"]).select(
            "tree",
            "node",
            F.col("above.up").alias("up"),
            (F.col("score") + F.col("above.score")).alias("score"),
            F.least("least", "above.least").alias("least"),
        )
        steps.append(_stored(further, f"{folder}/{len(steps)}"))


def thread_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """tree, leaf, node and above: every message of the best ``branches`` paths of each tree, or of all.

    ``messages`` has tree, node, parent and score, each node once.  above
    counts the messages between ``node`` and the path's last one, the leaf.
    """
    spark, folder = messages.sparkSession, fresh_path(messages.sparkSession, "threads")
    known = messages.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    links = messages.join(known, ["tree", "parent"], "left").select("tree", "node", "up", score, F.col("node").alias("least"))
    steps, circling = _climb(links, f"{folder}/up")
    if not circling.isEmpty():
        on_circle = circling.select("tree", F.col("up").alias("node")).distinct()
        first = circling.where("node = least").join(on_circle, ["tree", "node"]).select("tree", "node", F.lit(True).alias("first"))
        cut = steps[0].join(first, ["tree", "node"], "left").withColumn("up", F.when(F.col("first").isNull(), F.col("up")))
        steps, _ = _climb(cut.select(*links.columns), f"{folder}/cut")
    answered = steps[0].select("tree", F.col("up").alias("node")).where("node is not null").distinct()
    ended = reduce(DataFrame.unionByName, [s.where("up is null") for s in steps])
    leaves = ended.join(answered, ["tree", "node"], "left_anti")
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
        leaves = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    # From the longest step to the shortest, each adds the messages that far above those found so far.
    found = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    _stored(found, f"{folder}/path/0")
    for number, step in enumerate(reversed(range(len(steps))), 1):
        so_far = spark.read.schema(found.schema).parquet(*[f"{folder}/path/{k}" for k in range(number)])
        jump = steps[step].where("up is not null").select("tree", "node", "up")
        more = so_far.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("above") + (1 << step)).alias("above")
        )
        _stored(more, f"{folder}/path/{number}")
    return spark.read.schema(found.schema).parquet(*[f"{folder}/path/{k}" for k in range(len(steps) + 1)])


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree, leaf, formatted and loss (start and end of each text to learn, in characters).

    ``messages`` has tree, node, parent, role, text and score; the best
    ``branches`` paths of each tree are formatted.
    """
    said = F.struct(text_of("role").alias("role"), text_of("text").alias("text"), "parent", "score")
    nodes = messages.groupBy("tree", "node").agg(F.min(said).alias("m")).select("tree", "node", "m.*")
    nodes = _stored(nodes, fresh_path(messages.sparkSession, "messages"))
    paths = thread_paths(nodes, branches).select("tree", "leaf", "node", (-F.col("above")).alias("pos"))
    turns = paths.join(nodes, ["tree", "node"])
    written = turns.select(
        "tree",
        "leaf",
        "pos",
        (F.col("role") == LEARNED_ROLE).alias("learned"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    upto = Window.partitionBy("tree", "leaf").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.length("head") + F.length("body") + len(END)
    placed = written.withColumn("start", F.coalesce(F.sum(whole).over(upto), F.lit(0)) + F.length("head"))
    turn = F.struct(
        "pos",
        F.concat("head", "body", F.lit(END)).alias("turn"),
        "learned",
        F.struct("start", (F.col("start") + F.length("body")).alias("end")).alias("span"),
    )
    gathered = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "tree",
        "leaf",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, r"<\|turn\|>")
    turns = F.slice(parts, 2, F.size(parts))

    def turn(part: Column) -> Column:
        role, body = F.split_part(part, F.lit(TEXT), F.lit(1)), F.split_part(part, F.lit(TEXT), F.lit(2))
        return F.struct(unescape(role).alias("role"), unescape(F.split_part(body, F.lit(END), F.lit(1))).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def messages_from_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Rows of one conversation with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("tree", "node", parent.alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what the formatted text gives back, with digests."""
    made = format_threads(messages_from_turns(turns))
    back = made.select(
        F.col("tree").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    sha = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(joined).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )
