"""Turn trees of replies into conversations, formatted as text with a loss mask.

Every path from a root to a leaf is a conversation. Paths are found by joining messages
with their ancestors, the distance doubling each time, ranked by the scores of their
messages, and the best of each tree are formatted.

A turn is `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line feed. Control
strings within texts get a backslash after their first character, one more than they
have, so texts can't end a turn and are read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates in common use give a meaning to, without their first character.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape_control(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape_control(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """(tree, leaf, node, depth): the messages on the paths that are kept.

    `messages` has columns tree, node, parent and score; a root's parent is null. Depth
    counts down to the leaf, which has 0. A path ranks by its messages' mean score, null
    counting as 0, then by the leaf's node; `best` paths a tree are kept, or all if None.
    """
    edges = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint()
    parents = edges.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    paths = edges.join(parents, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("depth"))
    jumps, step = edges.where("parent is not null").select("tree", "node", F.col("parent").alias("above")), 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("depth") + step).alias("depth"))
        paths = paths.unionByName(further).checkpoint()
        next_ = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps, step = jumps.join(next_, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")).checkpoint(), 2 * step
    if best is None:
        return paths
    ranked = paths.join(edges.drop("parent"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("tree", "leaf")
    return paths.join(chosen, ["tree", "leaf"])


def format_replies(messages: DataFrame, best: int | None = 1, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(tree, leaf, formatted, loss): one row per kept path.

    `messages` has columns tree, node, parent, role, text and score; (tree, node) is unique
    and not null, and parents form no cycle. `loss` lists (start, length) of the texts of
    `learned` roles in `formatted`, in characters from 0. Null roles and texts are empty.
    A message whose parent is missing starts no path of its own but ends its replies'. An
    empty table gives no rows.
    """
    text, role = F.coalesce(escape_control(F.col("text")), F.lit("")), F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(BEGIN), F.url_encode(role), F.lit("\n"))
    turns = messages.select("tree", "node", head.alias("head"), text.alias("body"), role.isin(*learned).alias("learned"))
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(END)
    placed = reply_paths(messages, best).join(turns, ["tree", "node"]).withColumn("end", F.sum(size).over(path)).select(
        "tree", "leaf", F.struct(F.col("end"), F.concat("head", "body", F.lit(END)).alias("turn"), "learned", F.length("body").cast("long").alias("length")).alias("at"))
    rows = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("at")).alias("turns"))
    loss = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
        (t["end"] - len(END) - t["length"]).alias("start"), t["length"].alias("length")))
    return rows.select("tree", "leaf", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape_control(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_messages(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before it, by turn.

    Rows with equal turns, repeated rows included, follow each other by role and text; rows
    without a turn come last.
    """
    order = Window.partitionBy(id_col).orderBy(F.col(turn_col).asc_nulls_last(), role_col, text_col)
    node = F.row_number().over(order).cast("long")
    return rows.select(F.col(id_col).alias("tree"), node.alias("node"), F.when(node > 1, node - 1).alias("parent"),
                       F.col(role_col).alias("role"), F.col(text_col).alias("text"), F.lit(0.0).alias("score"))
