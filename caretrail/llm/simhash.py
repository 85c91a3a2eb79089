"""SimHash near-duplicates: link documents whose fingerprints differ in few bits, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from caretrail.llm.documents import packed
from caretrail.operators.graph import connected_components

SEED = 42
MAX_BITS = 3
#: Fingerprints that may share an index entry before the entry is split by the other half's variants.
CROWD = 16_384


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of lower-cased (A-Z) words: a bit is 1 if set in over half the shingles' XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1]))[: len(words) - shingle + 1]
    ends = stops[shingle - 1 :] - 1
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), 65_536):
        spans = zip(starts[at : at + 65_536].tolist(), ends[at : at + 65_536].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (signed 64-bit) of every document row; NULL text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fp"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _half(fp: Column, which: Column) -> Column:
    """The lower (0) or upper (1) 32 bits."""
    return F.when(which == 0, fp.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned(fp, 32))


def _forests(max_bits: int):
    """For each list of fingerprints, links that connect all that chains of close pairs connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            lists = batch.column("fps")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                left = np.unique(values[i:j])
                queue = []
                while len(left) or queue:
                    if not queue:
                        queue, left = [left[0]], left[1:]
                    node = queue.pop()
                    near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
                    if near.any():
                        found = left[near]
                        left = left[~near]
                        queue.extend(found)
                        a.append(np.full(len(found), node))
                        b.append(found)
                    if not len(left):
                        break
            pairs = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

    return run


def close_links(fps: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that join all within three bits of each other.

    Of two 32-bit halves, one differs by at most one bit. Each half is indexed under its
    32 variants with one bit wiped, so such halves meet under an equal entry. Entries
    under which all halves are equal are kept for the first wiped bit only. Members of
    an entry are compared, and only links that connect something new leave the task. An
    entry with more than ``crowd`` members is first split by the same variants of the
    other half's two 16-bit quarters, one of which also differs by at most one bit.
    """
    variant = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("variant")
    entries = fps.select("fp", variant).withColumn("half", _half(F.col("fp"), F.shiftright("variant", 5)))
    wiped = F.expr("half & ~shiftleft(1L, variant & 31)")
    entries = entries.select("fp", "half", "variant", (F.shiftleft(F.col("variant").cast("long"), 32) + wiped).alias("entry"))
    same = W.partitionBy("entry")
    shared = (
        entries.withColumns({"n": F.count("fp").over(same), "low": F.min("half").over(same), "high": F.max("half").over(same)})
        .where((F.col("n") > 1) & ((F.col("low") < F.col("high")) | (F.expr("variant & 31") == 0)))
    )
    quarters = F.expr(
        "transform(sequence(0, 31), w -> shiftleft(CAST(w AS BIGINT), 16) + "
        "(shiftright(other, IF(w < 16, 0, 16)) & 65535 & ~shiftleft(1L, w & 15)))"
    )
    split = shared.withColumn("other", _half(F.col("fp"), 1 - F.shiftright("variant", 5))).select(
        "entry", "fp", F.explode(F.when(F.col("n") <= crowd, F.array(F.lit(-1).cast("long"))).otherwise(quarters)).alias("part")
    )
    groups = split.groupBy("entry", "part").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return groups.select("fps").mapInArrow(_forests(MAX_BITS), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``root`` and ``component_id`` of every document row.

    Documents are linked when their fingerprints differ by at most three bits; ``root``
    is one fingerprint that stands for the whole group, and ``component_id`` the smallest
    ``doc_id`` reachable over links, NULL only if no document of the group has an id.
    Documents without words share fingerprint zero.
    Copies are reduced to one fingerprint before anything is compared. Repeated rows stay
    separate rows; other columns are ignored; an empty table gives an empty result.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(distinct.select("fp"))).toDF("fp", "root")
    rooted = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fp", "root", "component_id")
    return prints.join(labels, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents, one of each group of near-duplicates: that with the smallest id (NULL last).

    Columns pass through, whatever their names. Texts without words (NULL and empty ones) are
    copies of each other; of rows that repeat a document one stays; an empty table gives an
    empty result.
    """
    members = near_duplicates(documents, shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    kept = members.groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    chosen = packed(documents).join(kept.toDF("kept_id", "kept_hash"), same, "left_semi")
    return chosen.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
