"""Hard negatives: vectors of another label that lie almost as close to an anchor as its positives do."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from caretrail.sources.storage import new_run_dir

SCALE = 256
#: Vectors of a block, blocks searched by one task, zone maps compared by one task, anchors of a team.
BLOCK, SPAN, ZONES, TEAM = 512, 16, 65_536, 1024

PACKED = (
    "length int, block long, lows array<double>, highs array<double>, "
    "ids array<long>, labels array<int>, vectors array<double>"
)
#: One score window of an anchor; ``nth`` numbers the windows of an anchor.
WINDOW = ("anchor_id", "nth", "label", "length", "vector", "low", "high", "team", "block")
FOUND = "anchor_id long, nth int, vec_id long, score long"


def hilbert_keys(vectors: np.ndarray, extent: float, bits: int = 2) -> list[bytes]:
    """Place of each vector on a Hilbert curve through all dimensions, as bytes that sort like it.

    Components between ``-extent`` and ``extent`` are cut to ``bits`` bits. The transform
    is Skilling's (2004): undo the turns of the curve from the highest bit down, then
    Gray-code the axes.
    """
    cells = np.floor((vectors / extent + 1) * 2 ** (bits - 1))
    axes = np.clip(cells, 0, 2**bits - 1).astype(np.uint8).T.copy()
    turns = [np.uint8(1 << b) for b in reversed(range(1, bits))]
    for bit in turns:
        for axis in axes:
            turned = axis & bit != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & (bit - 1)).astype(np.uint8)
            axes[0] ^= np.where(turned, bit - 1, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    last = axes[-1].copy()
    for bit in turns:
        axes ^= np.where(last & bit != 0, bit - 1, 0).astype(np.uint8)
    planes = np.concatenate([(axes >> b & 1).T for b in reversed(range(bits))], axis=1)
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def on_curve(vectors: DataFrame) -> DataFrame:
    """Rows with the ``length`` of their vector and the ``block`` of curve neighbours they belong to."""
    extent = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0

    @F.pandas_udf("binary")
    def key(column: pd.Series) -> pd.Series:
        padded = np.zeros((len(column), column.map(len).max()))
        for row, vector in zip(padded, column):
            row[: len(vector)] = vector
        return pd.Series(hilbert_keys(padded, extent))

    order = ["length", "key", "vec_id"]
    keyed = vectors.withColumns({"length": F.size("vector"), "key": key("vector")})
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("block", F.floor(F.monotonically_increasing_id() / BLOCK)).drop("key").checkpoint()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(table: pa.Table) -> pa.Table:
    """A block as one row, with the least and greatest value of every dimension."""
    vectors = _matrix(table["vector"])
    return pa.table({
        "length": table["length"][:1], "block": table["block"][:1],
        "lows": [vectors.min(axis=0)], "highs": [vectors.max(axis=0)],
        "ids": [table["vec_id"].to_numpy()], "labels": [table["label"].to_numpy()], "vectors": [vectors.ravel()],
    })


def reach(asking: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each asking vector can have with anything in each box."""
    up, down = np.maximum(asking, 0), np.minimum(asking, 0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def _needed(windows: pa.Table, zones: pa.Table) -> pa.Table:
    """Blocks that can hold a score inside a window of this team of anchors."""
    hit = np.zeros(len(zones), bool)
    if len(windows) and len(zones):
        least, most = reach(*map(_matrix, (windows["vector"], zones["lows"], zones["highs"])))
        low, high = (windows[c].to_numpy()[:, None] for c in ("low", "high"))
        hit = ((most >= low) & (least <= high)).any(axis=0)
    return zones.select(["team", "length", "block"]).filter(pa.array(hit))


def _search(same_label: bool, k: int):
    """Finds, per window, the ``k`` best vectors of each block."""

    def search(windows: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))]
        if len(windows) and len(blocks):
            asking = _matrix(windows["vector"])
            anchor, nth, label, low, high = (windows[c].to_numpy() for c in ("anchor_id", "nth", "label", "low", "high"))
            for n in range(len(blocks)):
                ids, labels, vectors = (blocks[c][n].values.to_numpy() for c in ("ids", "labels", "vectors"))
                scores = asking @ vectors.reshape(len(ids), -1).T
                fits = (scores >= low[:, None]) & (scores <= high[:, None]) & (anchor[:, None] != ids)
                row, at = np.nonzero(fits & ((label[:, None] == labels) == same_label))
                order = np.lexsort((ids[at], -scores[row, at], row))
                row, at = row[order], at[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, at = row[best], at[best]
                found.append((anchor[row], nth[row], ids[at], scores[row, at].astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "nth", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def best_in_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, nth, rank, vec_id, score`` of the ``k`` best vectors in each score window.

    An anchor's own block is searched first. If it has ``k`` vectors in the window, the last
    of them is a floor for all others. Zone maps then tell which blocks can reach into a
    window of a team of anchors, and only those are read.
    """
    own, search = ["length", "block"], _search(same_label, k)
    near = windows.groupBy(*own).cogroup(blocks.groupBy(*own)).applyInArrow(search, FOUND)
    floors = near.groupBy("anchor_id", "nth").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    raised = windows.drop("block").join(floors, ["anchor_id", "nth"], "left")
    raised = raised.withColumn("low", F.greatest("low", F.col("floor").cast("double"))).drop("floor", "n").checkpoint()

    n_blocks, n_teams = blocks.count(), (raised.agg(F.max("team")).first()[0] or 0) + 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")

    def parts(size: int) -> int:
        return -(-n_blocks // size) or 1

    keys = ["team", "length", "part"]
    zones = blocks.select(*own, "lows", "highs", part(parts(ZONES)).alias("part"), each(n_teams).alias("team"))
    asked = raised.withColumn("part", each(parts(ZONES)))
    needed = asked.groupBy(*keys).cogroup(zones.groupBy(*keys)).applyInArrow(_needed, "team int, length int, block long")

    chosen = blocks.drop("lows", "highs").withColumn("part", part(parts(SPAN))).join(needed, own)
    asked = raised.withColumn("part", each(parts(SPAN)))
    found = asked.groupBy(*keys).cogroup(chosen.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(W.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` that come close to it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    ``is_anchor`` is a condition on ``vec_id``. Components are scaled by 256 and rounded down;
    a score is the integer inner product with the anchor (exact below 2**53), and ties go to
    the smaller ``vec_id``. Positives share the anchor's label. Negatives have another one,
    and score between ``percent`` percent of the positive's score and that score. An anchor
    without positives gives no rows, nor does a positive without such negatives.

    Vectors are stored as Parquet blocks of neighbours on a Hilbert curve under the shared
    folder, each with the range of every dimension.

    Rows without an id or label, and vectors that are NULL or empty or hold a NULL, NaN or
    infinite component take no part. Of rows that repeat an id, the one with the smallest
    label and vector counts. Only vectors of equal length are compared. An empty table
    gives no rows; columns besides ``vec_id``, ``label`` and ``embedding`` play no part.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    row = F.min(F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector")))
    placed = on_curve(usable.groupBy("vec_id").agg(row.alias("row")).select("vec_id", "row.*"))
    spark = placed.sparkSession
    folder = new_run_dir(spark, "negatives")
    placed.groupBy("length", "block").applyInArrow(_pack, PACKED).write.parquet(folder)
    blocks = spark.read.schema(PACKED).parquet(folder)

    anchors = placed.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    teams = -(-anchors.count() // TEAM) or 1
    anchors = anchors.repartitionByRange(teams, "block", "anchor_id").withColumn("team", F.spark_partition_id()).checkpoint()

    everything = {"nth": F.lit(0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    close = best_in_windows(anchors.withColumns(everything).select(*WINDOW), blocks, True, positives)
    close = close.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # in whole numbers: the least score that is percent % of the positive's; none lies below a negative score
    low = F.expr(f"(positive_score * {percent} + 99) div 100").cast("double")
    near = close.where("positive_score >= 0").withColumns({"low": low, "high": F.col("positive_score").cast("double")})
    found = best_in_windows(anchors.join(near, "anchor_id").select(*WINDOW), blocks, False, negatives)
    return found.join(close, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
