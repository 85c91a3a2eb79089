"""Toxicity by weak supervision: many crude voters, a generative model of how good they are, then a linear classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.documents import without

#: Lexicon voters: insults and abuse by theme, in the languages of the corpus.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb dumbass imbecile cretin dimwit halfwit brainless fool idiota estúpido imbécil tonto dumm dummkopf trottel depp stupide crétin débile abruti",
    "worthlessness": "loser losers worthless useless pathetic failure nobody versager wertlos erbärmlich inútil patético fracasado minable pathétique",
    "filth": "scum trash garbage filth filthy vermin parasite pig swine abschaum dreck müll schwein basura escoria cerdo ordure déchet racaille porc",
    "disgust": "disgusting revolting repulsive vile ugly gross widerlich ekelhaft hässlich asqueroso repugnante feo dégoûtant répugnant moche",
    "mockery": "clown clowns joke freak weirdo creep payaso bouffon witzfigur spinner",
    "profanity": "fuck fucking fucked shit bullshit bitch bastard asshole damn crap scheiße arschloch mierda puta cabrón gilipollas merde putain connard salope",
    "threat": "kill murder strangle hang töten umbringen matar tuer",
}
#: Pattern voters.
PATTERNS = {
    "address": r"(?i)\b(?:you|you're|u)\s+(?:are\s+)?(?:an?\s+|such\s+an?\s+|so\s+)?(?:idiot|moron|stupid|dumb|loser|pathetic|worthless|disgusting|clown|trash|scum)\b",
    "dismissal": r"(?i)\b(?:shut\s+up|go\s+to\s+hell|get\s+lost|drop\s+dead|kill\s+yourself|nobody\s+likes\s+you|i\s+hate\s+you|halt\s+die\s+klappe|ta\s+gueule|cállate)\b",
}
#: The last voter: markers learned from toxic labelled texts, whatever the language.
VOTERS = (*LEXICONS, *PATTERNS, "learned")
#: Most labelled rows that words are learned from.
LABELLED_ROWS = 20_000
#: Most texts, labelled or not, that the classifier is fitted on.
FITTED_ROWS = 50_000
#: Letters of the stems that bind words into families.
STEM_SIZES = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")


def markers_of(text: str) -> set[str]:
    """The different words of a text and, as ``stem*``, the stems that at least two of them extend."""
    words = set(WORD.findall(text.lower()))
    markers = set(words)
    for n in STEM_SIZES:
        seen: set[str] = set()
        for word in words:
            if len(word) > n:
                stem = word[:n]
                if stem in seen:
                    markers.add(stem + "*")
                else:
                    seen.add(stem)
    return markers


def toxic_markers(texts: DataFrame, min_share: float = 0.02, min_odds: float = 8.0) -> list[str]:
    """Markers of at least ``min_share`` of the toxic texts, ``min_odds`` times as often there as in others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column("toxic"), batch.column("text")):
                found = list(markers_of(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()] * len(found), pa.int32()), pa.array(found, pa.string())], ["toxic", "marker"])

    toxic, clean = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not toxic or not clean:
        return []
    found = texts.select(F.col("toxic").cast("int"), "text").mapInArrow(run, "toxic int, marker string")
    counts = found.groupBy("marker").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = (F.col("t") / toxic) / ((F.col("c") + 1) / (clean + 1))
    # at most (markers per text) / min_share markers can pass, whatever the corpus
    return [r.marker for r in counts.where((F.col("t") >= max(5, min_share * toxic)) & (odds >= min_odds)).select("marker").orderBy("marker").collect()]


def fewest_markers(markers: list[str], hits: list[list[int]], toxic: list[int], min_new: int = 5) -> list[str]:
    """The markers that explain the toxic texts, each chosen for covering the most that no earlier one covers.

    ``hits`` has the indexes of the markers in each text. Words that merely recur in copies of
    one toxic text are left out this way, since a marker of more texts covers them.
    """
    holds = np.zeros((len(markers), len(hits)), bool)
    for text, found in enumerate(hits):
        holds[found, text] = True
    is_toxic = np.array(toxic, bool)
    false = holds[:, ~is_toxic].sum(1)
    open_, chosen = is_toxic.copy(), []
    while len(markers) and (gain := holds[:, open_].sum(1) - false).max() >= min_new:
        best = int(gain.argmax())
        chosen.append(markers[best])
        open_ &= ~holds[best]
    return chosen


def vote_on(documents: DataFrame, terms: list[str], markers: list[str], *keep: str | Column) -> DataFrame:
    """``keep``, ``hits`` (indexes of terms, markers and patterns that occur) and ``votes`` (bit mask over ``VOTERS``)."""
    index = {t: i for i, t in enumerate([*terms, *markers])}
    voter = {w: i for i, name in enumerate(LEXICONS) for w in LEXICONS[name].split()}
    bits = [1 << voter[t] for t in terms] + [1 << len(VOTERS) - 1] * len(markers)
    known = index.keys()
    rows = documents.select(*keep, "text")
    names = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(len(bits) + i, 1 << (len(LEXICONS) + i), re.compile(p)) for i, p in enumerate(PATTERNS.values())]
        for batch in batches:
            hits, votes = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = sorted(index[m] for m in known & markers_of(text))
                mask = 0
                for i in found:
                    mask |= bits[i]
                for i, bit, pattern in patterns:
                    if pattern.search(text):
                        found.append(i)
                        mask |= bit
                hits.append(found)
                votes.append(mask)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(hits, pa.list_(pa.int32())), pa.array(votes, pa.int32())], [*names, "hits", "votes"]
            )

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(run, f"{kinds}, hits array<int>, votes int")


def label_model(counts: dict[int, int], judged: dict[tuple[int, int], int], rounds: int = 50) -> dict[int, float]:
    """Probability that a text is toxic, for every pattern of votes.

    ``counts`` has the number of unlabelled texts with each pattern, ``judged`` that of labelled
    ones by pattern and label. Each voter fires at one rate on toxic texts and at another on
    the rest. The rates are fitted to all texts by expectation maximisation, from how
    voters agree; labelled texts only anchor which class is which, and calibrate the result.
    Voters that still agree within a class share their errors, so the evidence of voters
    that say the same is divided by how much they are correlated.
    """
    states = sorted({*counts, *(mask for mask, _ in judged)})
    free = np.array([counts.get(mask, 0) for mask in states], float)
    known = [np.array([judged.get((mask, label), 0) for mask in states], float) for label in (0, 1)]
    fires = np.array([[mask >> v & 1 for v in range(len(VOTERS))] for mask in states], float).reshape(-1, len(VOTERS))
    # labelled texts weigh as much as all others, however many those are
    anchors = [w * max(free.sum() / max(sum(known).sum(), 1), 1) for w in known]
    toxic = np.where(fires.any(1), 0.6, 0.05)
    for _ in range(rounds):
        classes = free * (1 - toxic) + anchors[0], free * toxic + anchors[1]
        rates = [(fires.T @ w + start) / (w.sum() + 1) for w, start in zip(classes, (0.001, 0.1))]
        shared = np.zeros((len(VOTERS), len(VOTERS)))
        for w, rate in zip(classes, rates):
            off, spread = fires - rate, np.sqrt(rate * (1 - rate))
            shared = np.maximum(shared, (off.T * w) @ off / max(w.sum(), 1) / np.outer(spread, spread))
        np.fill_diagonal(shared, 0)
        shared = shared.clip(0, 1)
        fired = fires * np.log(rates[1] / rates[0]) / (1 + fires @ shared)
        held = (1 - fires) * np.log((1 - rates[1]) / (1 - rates[0])) / (1 + (1 - fires) @ shared)
        odds = math.log((classes[1].sum() + 1) / (classes[0].sum() + 1)) + fired.sum(1) + held.sum(1)
        toxic = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return dict(zip(states, calibrated(odds, *known).tolist()))


def calibrated(odds: np.ndarray, clean: np.ndarray, toxic: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Probabilities from log odds, stretched and shifted to fit the numbers of ``clean`` and ``toxic`` labelled texts.

    A weak pull towards the odds as they are keeps few labels from changing much.
    """
    odds = odds.clip(-30, 30)
    n, stretch, shift = clean + toxic, 1.0, 0.0
    for _ in range(steps if n.any() else 0):
        said = 1 / (1 + np.exp(-(stretch * odds + shift)))
        error = (n * said - toxic) / (n.sum() + 1)
        stretch -= 0.05 * (error @ odds + (stretch - 1) / (n.sum() + 1))
        shift -= 0.5 * (error.sum() + shift / (n.sum() + 1))
    return 1 / (1 + np.exp(-(stretch * odds + shift)))


def fit_linear(
    hits: list[list[int]], target: np.ndarray, size: int, texts: np.ndarray, penalty: float = 1e-4, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the terms that occur, fitted to soft labels.

    ``texts`` is the number of texts that each row stands for. Both classes weigh the same.
    """
    rows = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    cols = np.fromiter((i for h in hits for i in h), np.int64, len(rows))
    weights, bias = np.zeros(size), 0.0
    part = texts / texts.sum()
    toxic = part @ target
    balance = part * np.where(target > 0.5, 0.5 / max(toxic, 1e-6), 0.5 / max(1 - toxic, 1e-6))
    pace = np.full(size + 1, 1e-8)
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-(np.bincount(rows, weights[cols], len(hits)) + bias))) - target)
        slope = np.append(np.bincount(cols, error[rows], size) + penalty * weights, error.sum())
        pace += slope**2
        step = 0.5 * slope / np.sqrt(pace)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)


def score_toxicity(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``score`` (0 to 1, higher is more toxic) of every document row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn from; ids,
    sources and languages are never features. Markers are learned from up to ``labelled_rows``
    labelled documents, chosen by a hash, and make one more voter. The label model weighs the
    voters by their agreement on all documents. The classifier learns its posterior labels,
    never the given ones, on up to ``fitted_rows`` documents in which any term occurs.

    NULL and empty texts score like texts in which nothing occurs. Labels that are NULL or
    contradict each other are left out. Without labels of both kinds the start values of the
    voters decide. Repeated rows are scored each; other columns are ignored; an empty
    table gives an empty result.
    """
    clear = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    chosen = clear.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL").checkpoint()
    terms = sorted(set(" ".join(LEXICONS.values()).split()))
    markers = [m for m in toxic_markers(sample) if m not in terms]
    marked = vote_on(sample, terms, markers, "toxic").collect()  # labelled_rows rows of a few small integers, as below
    hits, is_toxic = [r.hits for r in marked], [r.toxic for r in marked]
    markers = fewest_markers(markers, [[i - len(terms) for i in h if len(terms) <= i < len(terms) + len(markers)] for h in hits], is_toxic)
    for_it = Counter(i for h, toxic in zip(hits, is_toxic) for i in h if toxic)
    against = Counter(i for h, toxic in zip(hits, is_toxic) for i in h if not toxic)
    terms = [t for i, t in enumerate(terms) if against[i] <= for_it[i]]  # an insult in one language may be harmless in another
    votes = vote_on(documents, terms, markers, "doc_id", F.xxhash64("text").alias("text_hash")).checkpoint()
    judged = Counter((r.votes, r.toxic) for r in vote_on(sample, terms, markers, "toxic").select("votes", "toxic").collect())
    voted = {r.votes: r["count"] for r in votes.groupBy("votes").count().collect()}  # at most 2 ** len(VOTERS) rows
    posterior = label_model({v: max(n - judged[v, 0] - judged[v, 1], 0) for v, n in voted.items()}, judged)
    size = len(terms) + len(markers) + len(PATTERNS)
    # texts in which nothing occurs are all alike, so the sample needs but one of them, with their weight
    telling = votes.where(F.size("hits") > 0).orderBy(F.xxhash64("doc_id", "text_hash")).limit(fitted_rows)
    fitted = telling.select("hits", "votes").collect()
    share = len(fitted) / max(sum(n for v, n in voted.items() if v), 1)
    hits = [[], *(r.hits for r in fitted)]
    target = np.array([posterior.get(0, 0.0), *(posterior[r.votes] for r in fitted)])
    weights, bias = fit_linear(hits, target, size, np.array([max(voted.get(0, 0) * share, 1.0), *[1.0] * len(fitted)]))
    table = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("hits", F.lit(bias), lambda sum_, i: sum_ + F.get(table, i))
    return votes.select("doc_id", "text_hash", (1 / (1 + F.exp(-total))).alias("score"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged; cases are handled as in :func:`score_toxicity`."""
    return without(documents, score_toxicity(documents, labels).where(F.col("score") >= threshold))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of a held-out fifth."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scored = score_toxicity(documents, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
