"""Benchmark decontamination: find test questions in documents even when their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.documents import without

#: Words in a template window.
WINDOW = 5
#: Share of a question's windows from which on a document counts as leaking it.
MIN_SHARE = 0.5
#: Most windows of all questions, about 40 bytes each, that are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Units of measure that stand after a number.
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|days?|weeks?|months?|years?|hours?|minutes?|seconds?|miles?|meters?|metres?|feet|inch(?:es)?|pounds?|ounces?|dollars?|euros?|cents?|percent|%|\\$|€"


def template(text: Column, names: bool = True) -> Column:
    """Text whose numbers, names and units are the placeholders ``#``, ``@`` and ``~``; the number of words stays.

    A name is a capitalised word after a word or comma, so not at the start of a sentence.
    Without ``names`` such words stay, as text in capitals would be names only.
    What is left is lower-cased and loses its punctuation.
    """
    spaced = F.regexp_replace(text, r"\s+", " ")
    named = F.regexp_replace(spaced, r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}'-]*", "@") if names else spaced
    numbered = F.regexp_replace(named, r"[+-]?\p{Nd}[\p{Nd}.,:/]*", "#")
    measured = F.regexp_replace(numbered, rf"(?i)(?<=#|# )(?:{UNITS})(?![\p{{L}}\p{{N}}])", "~")
    return F.regexp_replace(F.lower(measured), r"[^\p{L}@#~ ]+", "")


def windows(rows: DataFrame, *keys: str, size: int = WINDOW) -> DataFrame:
    """``keys``, ``pos`` (from 0), ``names`` and ``window`` (hash) of every run of ``size`` template words in ``text``.

    Each run comes twice: with placeholders for names, and with the names as words.
    """
    forms = {"named": True, "spelled": False}
    words = rows.select(*keys, *[F.split(template(F.col("text"), names), " ").alias(form) for form, names in forms.items()])

    def runs(form: str) -> Column:
        hashed = F.transform(form, lambda word, i: F.xxhash64(word, *[F.get(form, i + k) for k in range(1, size)]))
        return F.slice(hashed, F.lit(1), F.greatest(F.size(form) - (size - 1), F.lit(0)))

    both = words.select(*keys, F.greatest(F.size("named") - (size - 1), F.lit(0)).alias("n"), F.concat(*map(runs, forms)).alias("runs"))
    # An inner explode would add a filter on the runs, which is pushed below the templates and computes them for every word.
    each = both.select(*keys, "n", F.posexplode_outer("runs").alias("at", "window")).where("window IS NOT NULL")
    return each.select(*keys, (F.col("at") % F.col("n")).alias("pos"), (F.col("at") < F.col("n")).alias("names"), "window")


def _plain_windows(questions: DataFrame) -> DataFrame:
    """Windows of the questions that hold two plain words or more; placeholders alone prove nothing."""

    def plain(names: bool) -> DataFrame:
        words = questions.select("item_id", F.split(template(F.col("text"), names), " ").alias("words"))
        return words.select("item_id", F.lit(names).alias("names"), F.posexplode(F.transform("words", lambda word, i: F.size(
            F.filter(F.slice("words", i + 1, WINDOW), lambda w: w.rlike(r"\p{L}"))
        ))).alias("item_pos", "plain")).where("plain >= 2").drop("plain")

    found = windows(questions, "item_id").withColumnRenamed("pos", "item_pos")
    proving = found.join(plain(True).unionByName(plain(False)), ["item_id", "names", "item_pos"])
    return proving.groupBy("item_id", "item_pos", "window").agg(F.max("names").alias("names"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers, names or units.

    Windows of five template words are joined by hash, with placeholders for names or with
    the names as words, so that text in capitals is found too; there, changed names count as
    changed words. A document that has at least ``min_share`` of a question's windows, of all
    or of those that prove something without their names, is checked for slot consistency:
    along the best alignment, every value of the question must stand for one value in the document.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``share``, ``slots`` (placeholders
    compared), ``changed`` (those with another value). NULL or short texts have no windows;
    questions under five words cannot be matched. Repeated rows, of either table, count
    once; other columns are ignored; an empty table gives an empty result. Windows of documents
    are not collected: only those that hit a question leave the join.
    """
    questions = benchmark.where("text IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    wanted = _plain_windows(questions).checkpoint()
    totals = wanted.groupBy("item_id").agg(
        F.collect_set("item_pos").alias("all"), F.collect_set(F.when(F.col("names"), F.col("item_pos"))).alias("nameless")
    )
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    small = wanted.count() <= BROADCAST_WINDOWS
    hits = windows(keyed, "doc_id", "text_hash").drop("names").join(F.broadcast(wanted.drop("names")) if small else wanted.drop("names"), "window")
    aligned = hits.groupBy("doc_id", "text_hash", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")).agg(
        F.collect_set("item_pos").alias("at")
    )

    def share(of: str) -> Column:
        return F.when(F.size(of) > 0, F.size(F.array_intersect("covered", of)) / F.size(of))

    found = (
        aligned.groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("at"))).alias("covered"),
            F.max(F.struct(F.size("at").alias("n"), "shift", "at")).alias("best"),
        )
        .join(totals, "item_id")
        .withColumn("share", F.greatest(share("all"), share("nameless")))
        .where(F.col("share") >= min_share)
        .drop("covered", "all", "nameless")
    ).checkpoint()
    texts = keyed.join(found.select("doc_id", "text_hash").distinct().toDF("_id", "_hash"),
                       F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
    raw = texts.groupBy("doc_id", "text_hash").agg(F.first("text").alias("text")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.split(F.regexp_replace("text", r"\s+", " "), " ").alias("said")
    )
    asked = questions.select("item_id", F.split(F.regexp_replace("text", r"\s+", " "), " ").alias("asked"), F.split(template(F.col("text")), " ").alias("form"))
    both = found.join(raw, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).join(asked, "item_id")

    def bare(word: Column) -> Column:
        return F.regexp_replace(F.lower(word), r"[^\p{L}\p{N}]", "")

    covered = F.array_distinct(F.flatten(F.transform("best.at", lambda i: F.sequence(i, i + WINDOW - 1))))
    slots = F.filter(covered, lambda i: F.get("form", i).rlike("[#@~]"))
    pairs = F.transform(slots, lambda i: F.struct(bare(F.get("asked", i)).alias("asked"), bare(F.get("said", i + F.col("best.shift"))).alias("said")))
    checked = both.withColumn("pairs", pairs)
    consistent = F.size(F.array_distinct("pairs")) == F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"])))
    return checked.where(consistent).select(
        "doc_id", "text_hash", "item_id", "share", F.size("pairs").alias("slots"),
        F.size(F.filter("pairs", lambda p: p["asked"] != p["said"])).alias("changed"),
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, columns unchanged; cases are handled as in :func:`find_leaks`."""
    return without(documents, find_leaks(documents, benchmark))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how much of it."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(documents, benchmark).drop("text_hash")
