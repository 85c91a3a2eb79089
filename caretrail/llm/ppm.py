"""Language-model scores by prediction by partial matching over bytes, beside a plain word-frequency score."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Longest context in bytes, and shortest that is counted in parts. A context and its next byte fill 48 bits.
ORDER, LEAST = 5, 2
#: Taken off every count in the trie and given to symbols not yet seen in the context.
DISCOUNT = 0.35
#: Bytes of text that are scored in one task, and that are sorted at once there.
BLOCK_BYTES, SORT_BYTES = 40_000_000, 2_000_000
#: Ranges of values that are added up one after the other, and rows that go back to Spark at once.
RANGES, BATCH_ROWS = 16, 1 << 16
#: Stands for the end of a text among its words; no word contains white space.
END = b"\n"


def events(texts: list[bytes]) -> np.ndarray:
    """For every byte of every text, and for a zero byte after it: that byte and the five before it, in 48 bits.

    Texts begin in the context of five zero bytes.
    """
    padding = b"\0" * ORDER
    data = np.frombuffer(padding.join([b"", *texts, b""]), np.uint8)
    codes = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        codes <<= np.uint64(8)
        codes |= data[i : len(data) - ORDER + i]
    # Behind each text's own bytes come those that begin in the padding.
    spans = np.array([(len(t) + 1, ORDER - 1) for t in texts]).ravel()
    return codes[np.repeat(np.resize([True, False], len(spans)), spans)]


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.empty(0, np.int64)


def _portions(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts (A-Z) in portions that sort quickly, each with its first row; no text is cut."""
    column = table.column("text")
    first, texts, size = 0, [], 0
    for row, value in enumerate(column):
        texts.append((value.as_py() or b"").lower())
        size += len(texts[-1])
        if size >= SORT_BYTES or len(texts) == 1 << 16:
            yield first, texts
            first, texts, size = row + 1, [], 0
    if texts:
        yield first, texts


def _added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values among all ``codes``, each in order, with the sums of their counts.

    Goes from one range of values to the next, since sorting takes several times the memory of what is sorted.
    """
    longest = max(codes, key=len)
    edges = longest[:: len(longest) // RANGES + 1][1:]
    cuts = [np.concatenate(([0], np.searchsorted(c, edges), [len(c)])) for c in codes]
    found, sums = [], []
    for k in range(len(edges) + 1):
        joined = np.concatenate([c[cut[k] : cut[k + 1]] for c, cut in zip(codes, cuts)])
        order = np.argsort(joined)
        joined = joined[order]
        at = _runs(joined)
        found.append(joined[at])
        sums.append(np.add.reduceat(np.concatenate([n[cut[k] : cut[k + 1]] for n, cut in zip(counts, cuts)])[order], at))
    return np.concatenate(found), np.concatenate(sums)


def _in_batches(table: pa.Table) -> pa.Table:
    """The same rows in small batches, which Spark takes over one at a time."""
    return pa.Table.from_batches(table.to_batches(max_chunksize=BATCH_ROWS), table.schema)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one in the training texts, with a zero byte around each text; bytes of all texts as pair -1."""
    size, pairs = 0, np.zeros(1 << 16, np.int64)
    for batch in batches:
        table = pa.Table.from_batches([batch])
        size += pc.sum(pc.binary_length(table.column("text"))).as_py() or 0
        for _, texts in _portions(table.filter(table.column("train"))):
            data = np.frombuffer(b"\0".join([b"", *texts, b""]), np.uint8)
            pairs += np.bincount(data[:-1].astype(np.uint16) << 8 | data[1:], minlength=1 << 16)
    found = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(pairs[found], size))], ["pair", "n"])


def ask(table: pa.Table) -> pa.Table:
    """The distinct words and byte contexts of one block of documents, with their counts in its training texts."""
    trained = table.column("train").to_numpy(zero_copy_only=False)
    words, others, grams, counts = Counter(), set(), [], []
    for first, texts in _portions(table):
        learn = trained[first : first + len(texts)]
        for text, known in zip(texts, learn.tolist()):
            (words if known else others).update(text.split())
        codes = events(texts) << np.uint64(1)
        codes |= np.repeat(learn, [len(t) + 1 for t in texts]).astype(np.uint64)
        codes.sort()
        at = _runs(codes >> np.uint64(1))
        grams.append(codes[at] >> np.uint64(1))
        codes &= np.uint64(1)
        counts.append(np.add.reduceat(codes.view(np.int64), at))
        if sum(map(len, grams[1:])) > SORT_BYTES:
            grams, counts = ([x] for x in _added(grams, counts))
    words[END] = int(trained.sum())
    words.update(dict.fromkeys(others.difference(words), 0))
    codes, counts = _added(grams, counts)
    block = table.column("block")[0]

    def rows(gram: np.ndarray, word: pa.Array, n: np.ndarray) -> pa.Table:
        return pa.table({"block": pa.repeat(block, len(n)), "gram": pa.array(gram), "word": word, "n": pa.array(n)})

    return _in_batches(pa.concat_tables([
        rows(codes.view(np.int64), pa.repeat(pa.scalar(b"", pa.binary()), len(codes)), counts),
        rows(np.full(len(words), -1), pa.array(list(words), pa.binary()), np.fromiter(words.values(), np.int64, len(words))),
    ]))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def code_lengths(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of every gram in the context of the bytes before it.

    The trie holds the grams with a count, and their endings: a context of one byte less
    counts a symbol once for every longer context in which it is seen. A symbol seen n times
    in a context of T symbols, D of them different, has probability (n - DISCOUNT) / T
    there, and a new one escapes to the next shorter context with DISCOUNT * D / T. There,
    the symbols already seen in the longer context are excluded from all counts. Contexts of
    one byte and of none have the plain counts of ``pairs``, which holds those of the whole
    training; behind them, all bytes never seen are equally likely.
    """
    mask = [np.int64((1 << 8 * (k + 1)) - 1) for k in range(ORDER + 1)]
    order = np.argsort(grams[counts > 0])
    level = {ORDER: (grams[counts > 0][order], counts[counts > 0][order].astype(float))}
    for k in range(ORDER - 1, LEAST - 1, -1):
        shorter, n = np.unique(level[k + 1][0] & mask[k], return_counts=True)
        level[k] = (shorter, n.astype(float))
    for k, plain in ((1, pairs), (0, pairs.reshape(256, 256).sum(axis=0))):
        level[k] = (np.flatnonzero(plain), plain[plain > 0].astype(float))
    out, open_ = np.zeros(len(grams)), np.arange(len(grams))
    longer: tuple = ()
    for k in range(ORDER, -1, -1):
        keys, n = level[k]
        contexts, own = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.bincount(own, n, len(contexts)), np.bincount(own, minlength=len(contexts)).astype(float)
        wanted = grams[open_] & mask[k]
        at, known = _find(contexts, wanted >> 8)
        t, d = (np.where(known, x[at] if len(x) else 0.0, 0.0) for x in (total, kinds))
        if k < ORDER:
            above, of_above = np.unique(level[k + 1][0] >> 8, return_inverse=True)
            hidden = np.bincount(of_above, n[_find(keys, level[k + 1][0] & mask[k])[0]], len(above)) if len(above) else np.empty(0)
            hidden_kinds = np.bincount(of_above, minlength=len(above))
            at, known = _find(above, (grams[open_] & mask[k + 1]) >> 8)
            t -= np.where(known, hidden[at] if len(above) else 0.0, 0.0)
            d -= np.where(known, hidden_kinds[at] if len(above) else 0.0, 0.0)
        at, seen = _find(keys, wanted)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = np.log10(((n[at] if len(n) else 1.0) - DISCOUNT) / t)
            escape = np.where(d > 0, np.log10(DISCOUNT * d / t), 0.0)
        out[open_] += np.where(seen, hit, escape)
        at, known = _find(contexts, wanted[~seen] >> 8)
        longer = np.where(known, kinds[at] if len(kinds) else 0.0, 0.0)
        open_ = open_[~seen]
    out[open_] -= np.log10(256 - longer)
    return out


def add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of the documents of one block, from the values of its words and byte contexts."""
    gram, value = answers.column("gram").to_numpy(), answers.column("value").to_numpy()
    is_word = gram < 0
    words = dict(zip(answers.column("word").filter(pa.array(is_word)).to_pylist(), value[is_word].tolist()))
    order = np.argsort(gram[~is_word])
    grams, lengths = gram[~is_word][order], value[~is_word][order]
    tokens, known, base, score = [], [], [], []
    for _, texts in _portions(documents):
        for text in texts:
            found = np.array([words[w] for w in text.split()] + [words[END]])
            tokens.append(len(found))
            known.append(int((found > 0).sum()))
            base.append(float(found.sum()))
        codes = events(texts) << np.uint64(16)
        codes |= np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in texts])
        codes.sort()
        at = _runs(codes >> np.uint64(16))
        found = lengths[np.searchsorted(grams, (codes[at] >> np.uint64(16)).view(np.int64))]
        each = np.repeat(found, np.diff(np.append(at, len(codes))))
        score.append(np.bincount((codes & np.uint64(0xFFFF)).astype(np.int64), each, len(texts)))
    return pa.table({
        "doc_id": documents.column("doc_id"), "train": documents.column("train"), "n_tokens": pa.array(tokens, pa.int64()),
        "n_known": pa.array(known, pa.int64()), "known_score": pa.array(base, pa.float64()), "score": pa.array(np.concatenate(score)),
    })


def score_texts(documents: DataFrame, train: Column) -> DataFrame:
    """Log10 probabilities of every whole text, under models learned from the rows where ``train`` holds.

    ``score`` is that of a byte-wise PPM model, ``base_score`` that of add-one smoothed word
    frequencies, with the end of a text as a word. Further columns: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``.
    A-Z are lower-cased first.

    Documents are dealt into blocks by hash. Each block asks for the distinct words and
    contexts it holds, whose counts are summed over all blocks, and gets back a value for
    each. So no task holds the whole vocabulary or trie, and nothing grows with a
    frequent word but one row per block.

    NULL texts are empty; an empty text has its end only. Where ``train`` is NULL the row
    is held out. Repeated rows are scored and learned from each; other columns are
    ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col("text").cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    found = dict(texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect())  # 65,537 rows at most
    blocks = found.pop(-1, 0) // BLOCK_BYTES + 1
    pairs = np.zeros(1 << 16, np.int64)
    pairs[np.array(list(found), np.int64)] = list(found.values())

    def answer_grams(table: pa.Table) -> pa.Table:
        grams, counts = (table.column(c).to_numpy() for c in ("gram", "total"))
        return _in_batches(pa.table({"gram": pa.array(grams), "value": pa.array(code_lengths(grams, counts, pairs))}))

    dealt = documents.select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    )
    asked = dealt.groupBy("block").applyInArrow(ask, "block int, gram long, word binary, n long").where("gram IS NOT NULL")
    same = W.partitionBy("gram", "word")
    counted = asked.withColumns({"total": F.sum("n").over(same), "first": F.min("block").over(same)})
    # Three readers follow. As all need the same columns and non-NULL grams and otherwise filter only what the window
    # adds, Spark counts once for all.
    gram = F.when((F.col("total") >= 0) & (F.col("first") <= F.col("block")), F.col("gram"))
    once = F.col("first") == F.col("block")
    context = F.pmod(F.hash(F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))), F.lit(64 + 4 * blocks))
    trie = (
        counted.where((gram >= 0) & once).select("gram", "total", context.alias("part"))
        .groupBy("part").applyInArrow(answer_grams, "gram long, value double")
    )
    of_grams = counted.where(gram >= 0).select("block", "gram", "word").join(trie, "gram")
    of_words = counted.where(gram < 0).select("block", "gram", "word", F.log10(F.col("total") + 1).alias("value"))
    answers = of_words.unionByName(of_grams)
    sums = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id long, train boolean, n_tokens long, n_known long, known_score double, score double"
    )
    corpus = counted.where((gram < 0) & once & (F.col("total") > 0)).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("train_tokens"), F.count("total").alias("kinds")
    )
    return sums.join(F.broadcast(corpus)).select(  # one row
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        (F.col("known_score") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("kinds") + 1)).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned without a held-out seventh."""
    in_training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), in_training)
