"""Reply trees as training conversations.

A tree holds messages and the replies to them; every path from its first message
to a reply that nobody answered is a conversation.  Paths come from self-joins
that double in reach: the first finds each message's parent, the next its
ancestor two steps up, then four, and so on, so a path of a thousand messages
takes ten joins.  Texts stay out of these joins and travel once, to the
conversations chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import settle, written

# Control strings of common chat templates, without their first character: <|...|>, <s>, </s>, <<SYS>>, [INST] and the like.
CONTROL_TAILS = r"\||/?s>|/?SYS>|/?INST\]"


@dataclass(frozen=True)
class Template:
    """Marks around each turn: ``start`` role ``middle`` text ``end``.

    All three must begin like a control string, so that no escaped text holds them.
    """

    start: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    trained_role: str = "assistant"


CHAT = Template()


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of every control string; other text stays as it is."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{CONTROL_TAILS}))", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{CONTROL_TAILS}))", "$1")


def conversation_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"]))


def turns_of(formatted: Column, template: Template = CHAT) -> Column:
    """Roles and texts read back from a formatted conversation."""
    literal = lambda mark: r"\Q" + mark + r"\E"
    turns = F.filter(F.split(formatted, literal(template.end), -1), lambda turn: turn != "")

    def parts(turn: Column) -> Column:
        role = F.substring_index(turn, template.middle, 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(template.start), F.lit(""))).alias("role"),
            unescaped(F.substring_index(turn, template.middle, -1)).alias("text"),
        )

    return F.transform(turns, parts)


def _ancestors(replies: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Tables of ancestors 1, 2, 4, ... steps up, and the messages above which replies run in a circle (None for none)."""
    steps = [settle(replies)]
    while not steps[-1].isEmpty():
        if 2 ** (len(steps) - 1) >= largest:
            return steps[:-1], steps[-1].select("tree_id", "message_id")
        further = steps[-1].select("tree_id", F.col("message_id").alias("ancestor_id"), F.col("ancestor_id").alias("next_id"))
        steps.append(settle(steps[-1].join(further, ["tree_id", "ancestor_id"]).select("tree_id", "message_id", F.col("next_id").alias("ancestor_id"))))
    return steps[:-1], None


def tree_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``tree_id``, ``leaf_id``, ``message_id`` and ``above``, its steps from the leaf.

    A reply to a missing message, or to itself, starts a path.  Messages whose replies run
    in a circle have no first message and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    replies = nodes.where("parent_id <> message_id").join(parents, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("ancestor_id")
    )
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    steps, circular = _ancestors(replies, largest)
    answered = replies.select("tree_id", F.col("ancestor_id").alias("message_id"))
    leaves = nodes.select("tree_id", "message_id").join(answered, ["tree_id", "message_id"], "left_anti")
    if circular is not None:
        leaves = leaves.join(circular, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    for power in reversed(range(len(steps))):
        here = F.struct("message_id", "above")
        up = F.struct(F.col("ancestor_id").alias("message_id"), (F.col("above") + 2**power).alias("above"))
        both = F.when(F.col("ancestor_id").isNull(), F.array(here)).otherwise(F.array(here, up))
        paths = paths.join(steps[power], ["tree_id", "message_id"], "left").select("tree_id", "leaf_id", F.explode(both).alias("at"))
        paths = paths.select("tree_id", "leaf_id", "at.*")
    return paths


def best_conversations(messages: DataFrame, branches: int = 4, template: Template = CHAT) -> DataFrame:
    """The ``branches`` best paths of every reply tree, each formatted as one conversation.

    ``messages`` needs ``tree_id``, ``message_id``, ``parent_id`` (NULL for a first message),
    ``role``, ``text`` and ``score``; other columns are ignored.  A path's score is the mean of its
    messages' scores, to nine decimal places; paths without scores come last, ties go to the smaller leaf.

    Returns ``tree_id``, ``leaf_id``, ``rank``, ``score``, ``n_turns`` and ``segments``: the formatted
    conversation in pieces, with ``loss`` true for the texts to train on.  NULL roles and texts
    count as empty, rows without a tree or message id are left out, and of rows with the same
    ids the smallest is kept.
    """
    ids = ["tree_id", "message_id"]
    content = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.col("score").cast("decimal(28,9)").alias("score"))
    nodes = written(messages.dropna(subset=ids).groupBy(*ids).agg(F.min(content).alias("m")).select(*ids, "m.*"))
    paths = settle(tree_paths(nodes))
    scored = paths.join(nodes.select(*ids, "score"), ids).groupBy("tree_id", "leaf_id").agg(F.avg("score").cast("double").alias("score"), F.count("*").alias("n_turns"))
    best = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), "leaf_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    turns = paths.join(chosen, ["tree_id", "leaf_id"]).join(nodes.select(*ids, "role", "text"), ids)
    pieces = F.array(
        F.struct(F.concat(F.lit(template.start), escaped(F.col("role")), F.lit(template.middle)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text")).alias("text"), (F.col("role") == template.trained_role).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
    )
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), pieces.alias("pieces"))))
    return turns.groupBy("tree_id", "leaf_id", "rank", "score", "n_turns").agg(
        F.flatten(F.transform(ordered, lambda turn: turn["pieces"])).alias("segments")
    )
