"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from caretrail.llm.documents import packed

WORD = r"[^\x20\x09-\x0D]+"
#: Pieces into which the shuffled order of a source is cut for running totals.
PIECES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` (words the mix should take) of every source.

    Sources in code-point order, NULL last, take the weights in turn and share ``share``
    times all words. A target stops at ``repeats`` times the source's size; what is left
    over is shared again by weight until no target is above. That is the smaller of the
    cap and ``level * weight``, with one level for all, found by filling up sources in the
    order in which they reach their cap. One row per source, so windows here stay small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    rows = numbered.withColumns({"weight": weight, "cap": F.col("source_size") * float(repeats)})
    full_at = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = W.partitionBy()
    filled = rows.withColumns({
        "budget": F.sum("source_size").over(everything) * share,
        "capped": F.coalesce(F.sum("cap").over(full_at.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(full_at.rowsBetween(0, W.unboundedFollowing)),
    })
    level = (F.col("budget") - F.col("capped")) / F.col("open")
    reached = F.min(F.when(level <= F.col("cap") / F.col("weight"), F.struct((F.col("cap") / F.col("weight")).alias("at"), level.alias("level")))).over(everything)
    return filled.withColumn("level", reached["level"]).select(
        "source", "source_no", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def fair_queue(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Each source is shuffled by a hash and passed over up to ``repeats`` times. A copy's
    virtual finish time is the source's words up to and including it, divided by the
    source's target. All copies are then ordered by finish time, and the queue is cut where
    its words reach the sum of the targets, so every source ends near its own target.

    Columns: ``doc_id``, ``text_hash``, ``source``, ``rows`` (equal rows in the input),
    ``size`` (words), ``source_size``, ``target``, ``finish`` (of the first copy),
    ``lap`` (finish time between a copy and the next one), ``copies``.

    Rows equal in id, source and text are queued together and get the same copies.
    NULL texts have no words and, like all empty documents, are never taken. A NULL
    source is a source of its own. Other columns are ignored; an empty table gives an
    empty result. Running totals are summed by pieces of the shuffled order first, so a
    source that holds most rows is spread over ``PIECES`` groups.
    """
    slim = (
        documents.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    sizes = slim.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = source_targets(sizes, weights, share, repeats).checkpoint()
    order = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    queued = (
        slim.join(targets, slim["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumns({"order": order, "piece": F.pmod(F.shiftright(order, 40), F.lit(PIECES)), "words": F.col("size") * F.col("rows")})
    )
    pieces = queued.groupBy("source_no", "piece").agg(F.sum("words").alias("words"))
    ahead = F.sum("words").over(W.partitionBy("source_no").orderBy("piece").rowsBetween(W.unboundedPreceding, -1))
    pieces = pieces.select("source_no", "piece", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    within = W.partitionBy("source_no", "piece").orderBy("order", "doc_id", "text_hash").rowsBetween(W.unboundedPreceding, 0)
    placed = queued.join(pieces, ["source_no", "piece"]).withColumns({
        "finish": F.try_divide(F.col("ahead") + F.sum("words").over(within), F.col("target")),
        "lap": F.try_divide("source_size", "target"),
    }).checkpoint()
    cut_finish, cut_order = _cut(placed, repeats)
    copies = sum(F.when(_before(k, cut_finish, cut_order), 1).otherwise(0) for k in range(repeats))
    return placed.select(
        "doc_id", "text_hash", "source", "rows", "size", "source_size", "target", "finish", "lap",
        F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0).alias("copies"),
    )


def _before(lap: int, cut_finish: float, cut_order: int) -> Column:
    """Whether the copy of pass ``lap`` stands before the cut or at it."""
    finish = F.col("finish") + lap * F.col("lap")
    return (finish < F.lit(cut_finish)) | ((finish == F.lit(cut_finish)) & (F.col("order") <= F.lit(cut_order)))


def _cut(placed: DataFrame, repeats: int) -> tuple[float, int]:
    """Finish time and shuffle key of the last copy that fits the sum of all targets.

    Virtual time is cut into ranges. Their totals, at most ``16 * PIECES`` rows, show in
    which range the budget runs out; only that range is put in exact order.
    """
    budget = placed.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    passes = F.explode(F.array(*[F.lit(k) for k in range(repeats)])).alias("pass")
    copies = placed.where("words > 0 AND target > 0").select("finish", "lap", "order", "words", passes).select(
        (F.col("finish") + F.col("pass") * F.col("lap")).alias("finish"), "order", "words"
    ).withColumn("range", F.least(F.floor(F.col("finish") * PIECES), F.lit(16 * PIECES)))
    spent = 0
    for at, words in sorted(tuple(r) for r in copies.groupBy("range").agg(F.sum("words")).collect()):
        if spent + words > budget:
            running = F.sum("words").over(W.partitionBy("range").orderBy("finish", "order").rowsBetween(W.unboundedPreceding, 0))
            fits = copies.where(F.col("range") == at).withColumn("running", running).where(F.col("running") <= budget - spent)
            last = fits.agg(F.max(F.struct("finish", "order"))).first()[0]
            return tuple(last) if last else (at / PIECES, -(2**63))
        spent += words
    return float("inf"), 0


def mix_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mixed corpus: every copy that the queue takes as a row of its own, in queue order.

    Adds ``finish``, the copy's virtual finish time, by which the result is range-sorted;
    a reader that takes the files in order sees all sources in their target proportions.
    Cases are handled as in :func:`fair_queue`.
    """
    queue = fair_queue(documents, weights, share, repeats).where("copies > 0")
    plan = queue.select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"),
        F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: F.col("finish") + k * F.col("lap")).alias("_finish"),
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & F.col("row.source").eqNullSafe(F.col("_source"))
    )
    columns = [F.col("row")[c].alias(c) for c in documents.columns if c != "finish"]
    return packed(documents).join(plan, same).select(*columns, F.explode("_finish").alias("finish")).orderBy("finish")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    queue = fair_queue(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    each = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    return queue.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), each.alias("row")
    ).drop("row")
