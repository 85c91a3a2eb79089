"""Line dedup: remove lines that spread over many sites, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.documents import packed

#: Sites from which on a line counts as boilerplate.
MIN_SITES = 5
#: Lines up to this number (under 50 bytes each) are sent to every executor, so that the copies of a
#: common line needn't meet in one task; beyond it they are joined by a shuffle.
MOST_SENT = 500_000
#: Base-2 logarithm of the registers of a sketch; its relative standard error is about 1.04 / 2 ** (LG / 2).
LG_REGISTERS = 11


def _sent(lines: DataFrame) -> DataFrame:
    """Stored rows of few columns, marked for a broadcast if they are few."""
    return F.broadcast(lines) if lines.count() <= MOST_SENT else lines


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; NULL if nothing is left."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (hash) and ``keeper`` (id and text hash of one document) of every line on ``min_sites`` or more sites.

    HyperLogLog sketches of the sites merge per line hash. Estimates within four standard
    errors and one of the threshold are settled by exact distinct counts. Equal lines of
    one document or site are merged before the shuffle. A NULL site is no site.
    """
    found = documents.select(
        F.col(site).cast("string").alias("site"),
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"),
    ).where("line IS NOT NULL")
    sketched = found.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_REGISTERS))).alias("sites"), F.min("doc").alias("keeper")
    )
    margin = 1 + 4 * 1.04 / 2 ** (LG_REGISTERS / 2) * min_sites
    candidates = sketched.where(F.col("sites") >= min_sites - margin).checkpoint()
    near = candidates.where(F.col("sites") <= min_sites + margin)
    exact = found.join(_sent(near.select("line")), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return candidates.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "keeper")


def drop_spread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """All documents, without the lines that stand on ``min_sites`` or more sites, however short; blank lines stay.

    The document with the smallest id that has such a line keeps it, so no content leaves
    the corpus altogether; a document left without lines stays with an empty text.
    ``n_chars``, if present, follows the new text. Lines compare without outer white
    space. NULL texts stay NULL, repeated rows stay and are treated alike, other columns
    pass through, and an empty table gives an empty result. Only hashes of lines are
    shuffled, and each document's text once.
    """
    spread = spread_lines(documents, site, min_sites)
    rows = packed(documents)
    on_lines = rows.select(
        "doc_id", "text_hash", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("text_hash") == F.col("keeper.text_hash"))
    extra = (
        on_lines.join(_sent(spread.checkpoint()), "line").where(~kept)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("line").alias("_drop"))
    )
    joined = rows.join(extra, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("_drop", line_hash(line)), F.lit(False)))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("_drop").isNull(), F.col("row.n_chars")).otherwise(F.length(text))} if "n_chars" in documents.columns else {})
    return joined.select(*[changed[c].cast(documents.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_spread_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
