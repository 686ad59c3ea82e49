"""Training views of a conversation, one from the perspective of each participant.

Each participant is the assistant once: their messages are what a model learns
to write, and everybody else appears as a named user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
#: Turns of a conversation that are rendered together.
TURNS_TOGETHER = 256


def perspectives(messages: DataFrame, conversation: str, turn: str, speaker: str, text: str, together: int = TURNS_TOGETHER) -> DataFrame:
    """One row per conversation, part and participant: the rendered ``dialogue`` and its ``masks``.

    A message reads ``<|role|name|>text<|end|>`` and a line feed, where the role
    is assistant for the participant's own messages, system for system messages
    (which nobody takes the part of) and user for the rest. ``masks`` has one
    struct per message: ``start`` and ``length`` in code points of what the
    message adds to the dialogue after its header, and ``learn``, true for the
    assistant's. The end mark is learnt too; the headers and line feeds are not.

    A conversation longer than ``together`` turns is rendered in parts by turn
    number, so one endless conversation doesn't meet in one task. Put end to end
    in order of ``part``, a participant's parts are the whole dialogue; ``start``
    is the place of a part in it, in code points. Every participant has a view of
    every part, also of those in which they are silent. Messages of equal turn stand in the order of speaker and text. A
    null turn comes first, in part 0; a null speaker is named unknown, and a
    null text is empty. A conversation in which only the system speaks has no
    perspective. Other columns of ``messages`` are ignored.
    """
    name = F.coalesce(F.col(speaker), F.lit("unknown"))
    part = F.coalesce(F.floor(F.col(turn) / together), F.lit(0)).cast("bigint")
    said = F.struct(
        F.col(turn).alias("turn"), name.alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    parts = (
        messages.select(F.col(conversation).alias("conversation"), part.alias("part"), said.alias("said"))
        .groupBy("conversation", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    )
    # Who speaks anywhere in a conversation, beside each of its parts: only names and numbers meet by conversation.
    size = F.length(name) + F.length(F.coalesce(F.col(text), F.lit(""))) + F.when(name == SYSTEM, len(SYSTEM)).otherwise(len("user")) + len("<|||><|end|>\n")
    heard = (
        messages.select(F.col(conversation).alias("whole"), part.alias("of"), name.alias("name"), size.cast("bigint").alias("size"))
        .groupBy("whole", "of", "name").agg(F.count("*").alias("messages"), F.sum("size").alias("size"))
        .groupBy("whole", "of").agg(F.sum("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("name", "messages"))).alias("messages"))
    )
    everyone = heard.groupBy("whole").agg(
        F.collect_list(F.struct("of", "size", "messages")).alias("parts"),
        F.array_distinct(F.flatten(F.collect_set(F.map_keys("messages")))).alias("names"),
    ).select("whole", "parts", F.explode(F.array_remove("names", SYSTEM)).alias("participant")).select("whole", "participant", F.inline("parts"))
    # The participant's own messages name them as the assistant, which is longer than a user.
    length = F.col("size") + (len("assistant") - len("user")) * F.coalesce(F.try_element_at("messages", F.col("participant")), F.lit(0))
    before = Window.partitionBy("whole", "participant").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    placed = everyone.select("whole", "of", "participant", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("start"))
    joined = parts.join(placed, F.col("conversation").eqNullSafe(F.col("whole")) & (F.col("part") == F.col("of")))
    views = joined.select("conversation", "part", "participant", F.col("start").alias("part_start"), "said")

    def role(message):
        return F.when(message["name"] == SYSTEM, SYSTEM).when(message["name"] == F.col("participant"), "assistant").otherwise("user")

    def render(message):
        head = F.concat(F.lit("<|"), role(message), F.lit("|"), message["name"], F.lit("|>"))
        body = F.concat(message["text"], F.lit("<|end|>"))
        return F.struct(head.alias("head"), body.alias("body"), (role(message) == "assistant").alias("learn"))

    def place(done, message):
        start = done["end"] + F.length(message["head"])
        mask = F.struct(start.alias("start"), F.length(message["body"]).alias("length"), message["learn"].alias("learn"))
        return F.struct((start + F.length(message["body"]) + 1).alias("end"), F.concat(done["masks"], F.array(mask)).alias("masks"))

    nothing = F.struct(F.lit(0).alias("end"), F.expr("CAST(array() AS array<struct<start: int, length: int, learn: boolean>>)").alias("masks"))
    rendered = views.withColumn("said", F.transform("said", render))
    return rendered.select(
        F.col("conversation").alias(conversation), "part", "participant", F.col("part_start").alias("start"),
        F.array_join(F.transform("said", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("dialogue"),
        F.aggregate("said", nothing, place)["masks"].alias("masks"),
    )
