"""Document rows carried through joins whole, so that their columns may have any name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``text`` and ``row``, a struct of all columns; ``row.*`` gives the document back."""
    row = F.struct("*").alias("row")
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", row)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that ``rejected`` doesn't name by ``doc_id`` (NULL equals NULL) and ``text_hash``."""
    named = rejected.select("doc_id", "text_hash").distinct().toDF("rejected_id", "rejected_hash")
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (F.col("text_hash") == F.col("rejected_hash"))
    return packed(documents).join(named, same, "left_anti").select("row.*")
