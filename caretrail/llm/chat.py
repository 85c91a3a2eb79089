"""Chat formatting: one training example per assistant turn, with everything said before as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text in which no ``<|`` is left: every such mark, however escaped already, gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def prefix_targets(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per turn of ``trained_role``: the rendered conversation up to and including that turn.

    Turns are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``; roles are URL-encoded
    and texts escaped, so what a speaker typed can never open or close a turn.

    Columns: ``conv_id``, ``example`` (position of its last turn, from 1), ``text``,
    ``loss_start`` and ``loss_end`` (code points of ``text``, end exclusive: only the
    reply is trained on), ``trainable``. A conversation that does not end with a trained
    turn has one more row with its whole text, an empty loss span and ``trainable`` false.

    Turns are ordered by ``turn``, then role, then text, NULL turns first. NULL roles and
    texts are empty; repeated rows are separate turns; other columns are ignored; an empty
    table gives an empty result. A conversation has to fit in one row, as each example
    holds all that precedes it; examples are produced one at a time.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("body")
    ).withColumn("piece", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"), "body", F.lit(END)))
    spoken = W.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = turns.select(
        "conv_id",
        F.row_number().over(spoken).alias("example"),
        "piece",
        (F.col("role") == trained_role).alias("trainable"),
        F.sum(F.length("piece")).over(spoken.rowsBetween(W.unboundedPreceding, 0)).cast("int").alias("stop"),
        F.length("body").alias("body_chars"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", "piece", "trainable", "stop", "body_chars"))).alias("turns")
    )
    ends = F.filter("turns", lambda t: t["trainable"] | (t["example"] == F.size("turns")))
    examples = whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("rendered"),
        F.transform(ends, lambda t: t.dropFields("piece")).alias("ends"),
    ).select("conv_id", "rendered", F.explode("ends").alias("at"))
    loss_end = F.col("at.stop") - len(END)
    return examples.select(
        "conv_id",
        "at.example",
        F.col("rendered").substr(F.lit(1), F.col("at.stop")).alias("text"),
        F.when(F.col("at.trainable"), loss_end - F.col("at.body_chars")).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        "at.trainable",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted examples say when they are read back.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every turn, each
    followed by a line feed), ``loss_chars`` and ``loss_sha256`` (all trained text in
    order), ``formatted_chars`` (code points of all examples).
    """
    examples = prefix_targets(conversations)
    reply = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    parts = F.split("whole", r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = part.substr(F.length(head) + 2, F.length(part))
        return F.concat(F.url_decode(head.substr(F.lit(len(START) + 1), F.length(head))), F.lit("\n"), unescape(body), F.lit("\n"))

    return read.select("conv_id", "formatted_chars", parts.alias("parts"), loss.alias("loss")).select(
        "conv_id",
        (F.size("parts") - 1).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(F.slice("parts", F.lit(1), F.size("parts") - 1), turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
