"""The text operators on small tables with NULLs, ties, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretrail.llm import benchmark, chat, html, lines, mixing, ppm, secrets, simhash, topk, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, line string"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa quebec romeo".split()


def sentence(seed: int, n: int = 40) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1)) % len(WORDS)] + str((seed + i) % 9) for i in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, a repeated row, NULL and empty texts, a NULL source and a NULL id."""
    texts = [sentence(1), sentence(1), sentence(2), None, "", "one two", sentence(3) + "\nshared line of five words", sentence(2)]
    rows = [(i, t, "en", None if i == 4 else f"s{i % 3}", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, sentence(9), None, "s0", 1, 1, None)], DOCS)


def test_chat_examples_read_back_exactly(spark):
    # made-up turns: speakers type control strings, one is escaped already
    said = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "a <\\| b <|"), (1, 2, "user", None), (2, 0, None, "x"), (1, 1, "assistant", "tie")]
    table = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    turns = "user\n<|im_end|>\n<|im_start|>assistant\nassistant\na <\\| b <|\nassistant\ntie\nuser\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"a <\\| b <|tie").hexdigest()
    assert (got[1].n_turns, got[2].n_turns, got[2].loss_chars) == (4, 1, 0)
    assert chat.prefix_targets(table.limit(0)).count() == 0


def test_scores_match_word_counts(documents):
    scored = ppm.score_texts(documents, F.col("doc_id") % 2 == 0).collect()
    assert len(scored) == documents.count()
    learned = Counter()
    for r in documents.collect():
        if r.doc_id is not None and r.doc_id % 2 == 0:
            learned.update([*(r.text or "").split(), None])
    total, kinds = sum(learned.values()), len(learned)
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in scored:
        tokens = [*(texts[r.doc_id] or "").split(), None]
        assert r.n_tokens == len(tokens) and r.train_tokens == total
        assert r.base_score == pytest.approx(sum(math.log10((learned[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score < 0
    assert ppm.score_texts(documents.limit(0), F.lit(True)).count() == 0


def test_ppm_counts_contexts_in_small_steps(monkeypatch):
    monkeypatch.setattr(ppm, "SORT_BYTES", 40)
    monkeypatch.setattr(ppm, "BATCH_ROWS", 16)
    texts = [f"{n % 7} made-up text {n * n}".encode() for n in range(60)]
    asked = ppm.ask(pa.table({"text": texts, "train": [True] * 60, "block": pa.array([3] * 60, pa.int32())}))
    assert max(b.num_rows for b in asked.to_batches()) == 16
    grams, counts = np.unique(ppm.events(texts).view(np.int64), return_counts=True)
    found = [(r["gram"], r["n"]) for r in asked.to_pylist() if r["gram"] >= 0]
    assert found == list(zip(grams.tolist(), counts.tolist()))


def test_byte_after_unseen_context_is_scored_by_its_frequency(spark):
    table = spark.createDataFrame([(0, "see the bee free the tree"), (1, "qqe"), (2, "qqz"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ppm.score_texts(table, F.col("doc_id") == 0).collect()}
    assert scores[1] > scores[2]
    (pairs,) = ppm.count_pairs(iter([pa.record_batch({"text": [b"tree"], "train": [True]})]))
    assert dict(zip(*pairs.to_pydict().values())) == {ord("t"): 1, 0x7472: 1, 0x7265: 1, 0x6565: 1, 0x6500: 1, -1: 4}
    plain = np.zeros(1 << 16, np.int64)
    plain[pairs["pair"].to_numpy()[:-1]] = pairs["n"].to_numpy()[:-1]
    known = ppm.events([b"tree"]).view(np.int64)
    after = (0x7171717265 << 8) + np.arange(256)
    values = ppm.code_lengths(np.append(known, after), np.append(np.ones(len(known), int), np.zeros(256, int)), plain)
    assert (10 ** values[len(known):]).sum() == pytest.approx(1)


def test_simhash_links_what_brute_force_links(documents):
    rows = simhash.near_duplicates(documents).collect()
    prints = {r.doc_id: r.fp & (2**64 - 1) for r in rows}
    assert len(rows) == documents.count() and prints[3] == prints[4] == 0
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == group[1] == 0 and group[7] == group[2] == 2
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({r.root for r in rows})


def test_close_fingerprints_meet_in_split_entries(spark):
    near = [0, 1, 3, 7, 15, 1 << 40, (1 << 40) | 7 << 50, 0x5555555555555555]
    fps = spark.createDataFrame([(x,) for x in near], "fp long")
    for crowd in (simhash.CROWD, 2):
        linked = {x for r in simhash.close_links(fps, crowd).collect() for x in r}
        assert linked == set(near[:-2]) | {near[-2]} and near[-1] not in linked


def test_mix_fills_targets(documents):
    queue = mixing.fair_queue(documents)
    rows = queue.collect()
    assert sum(r.rows for r in rows) == documents.count()
    assert all(0 <= r.copies <= 2 and (r["size"] or not r.copies) for r in rows)
    budget, taken = 1.5 * sum(r["size"] * r.rows for r in rows), sum(r.copies * r["size"] * r.rows for r in rows)
    assert budget - max(r["size"] * r.rows for r in rows) <= taken <= budget + 1e-6
    mixed = mixing.mix_documents(documents)
    assert mixed.count() == sum(r.copies * r.rows for r in rows)
    assert mixing.fair_queue(documents.limit(0)).count() == 0


def test_lines_on_many_sites_stay_once(spark):
    shared, own = "this line is on every site", "nobody else has line number"
    rows = [(i, f"{own} {i}\n  {shared}", "en", f"s{i}", 1, 1, "x") for i in range(6)] + [(9, None, None, None, None, 1, "x")]
    table = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in lines.drop_spread_lines(table, min_sites=5).collect()}
    assert got[9].text is None and shared in got[0].text
    assert all(got[i].text == f"{own} {i}" and got[i].n_chars == len(got[i].text) for i in range(1, 6))
    assert shared in lines.drop_spread_lines(table, min_sites=7).where("doc_id = 3").first().text


def test_short_and_tabbed_lines_count_too(spark):
    shared = ["All rights reserved.", "Menu", "home\tnews\tshop\tabout us"]
    rows = [(i, "\n".join([f"own {i}", "", *shared]), "en", f"s{i}", 1, 1, "x") for i in range(6)]
    got = {r.doc_id: r.text for r in lines.drop_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: rows[0][1]} | {i: f"own {i}\n" for i in range(1, 6)}


def test_reparameterised_question_is_a_leak(spark):
    question = "a train leaves the old station at 40 km per hour and needs 3 hours to reach the town of Velm, how far is Velm from there"
    other = question.replace("40", "75").replace("Velm", "Karst").replace("3 ", "8 ")
    broken = question.replace("Velm, how", "Karst, how")
    asked = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {question} ok"), (2, other), (3, sentence(4)), (4, None), (5, broken)], "doc_id long, text string")
    leaks = {r.doc_id: r for r in benchmark.find_leaks(docs, asked).collect()}
    assert set(leaks) == {1, 2} and leaks[1].changed == 0 and leaks[2].changed > 0
    assert {r.doc_id for r in benchmark.drop_leaks(docs, asked).collect()} == {3, 4, 5}


def test_question_in_capitals_is_a_leak(spark):
    question = "a train leaves the old station at 40 km per hour and needs 3 hours to reach the town of Velm"
    loud = "WHICH OF THE FOUR OLD BRIDGES OVER THE RIVER WAS BUILT FIRST"
    asked = spark.createDataFrame([(1, question), (2, loud)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"SO {question.upper()} OK"), (2, loud), (3, loud.lower()), (4, sentence(4).upper())], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.share, r.changed) for r in benchmark.find_leaks(docs, asked).collect()} == {(1, 1, 1, 0), (2, 2, 1, 0), (3, 2, 1, 0)}


def test_page_keeps_only_the_article():
    page = (
        "<body><div class=menu><a href=/>Home</a></div><div id=main><h1>Title</h1><p>First, &amp; long<br>paragraph, with text.<p>Second <b>bo</b>ld."
        "<div class='comments'><p>Reader, says, much, more, than, all.</div></div><footer>Imprint</footer><script>x='<p>'</script>"
    )
    assert html.main_text(page) == "Title First, & long paragraph, with text. Second bold."
    assert html.main_text("") == "" and html.main_text("<p>a < b") == "a < b"


@pytest.mark.parametrize("start", ['article class="post has-sidebar"', 'article class="sidebar-right"', 'div id="content" class="with-comments"', 'div class="post comments-open"'])
def test_article_named_like_furniture_stays(start):
    end = start.split()[0]
    page = f"<body><div class='post-comments'><p>Reader, says, more.</div><{start}><p>First, long, text.<p>Second.</{end}><div class='post related'><a href=/>Other, post, here</a></div>"
    assert html.main_text(page) == "First, long, text. Second."


@pytest.mark.parametrize("start", ["div", "main", "div class=entry-content"])
def test_page_without_article_keeps_all_parts(start):
    parts = "<section><p>Long, first, part, with, many, commas.<p>More, of, it.</section><ul><li>One<li>Two</ul><table><tr><td>Cell</table>bare <b>te</b>xt<section><p>End.</section>"
    page = f"<body><nav>Menu</nav><{start}>{parts}<ul><li><a href=/>Other page</a></ul></{start.split()[0]}><footer>Imprint</footer>"
    assert html.main_text(page).removesuffix(" Other page") == "Long, first, part, with, many, commas. More, of, it. One Two Cell bare text End."


@pytest.mark.parametrize("start", ["script src=/a/", "script src='/a'/", "style", "title", "template"])
def test_code_is_never_text(start):
    end = start.split()[0]
    assert html.main_text(f"<p>One, two.</p><{start}>var x = '<p>three';</{end} ><p>Four</p>") == "One, two. Four"


BROKEN = ["<a ", '<a "', "<a b=\"x'>", "<!", "</p>", "<div><header>x", "<div class='post comments'>x", "< ", "<script></script ", "<ul><li>", "<p id='", "<td>x</div>"]


@pytest.mark.parametrize("piece", BROKEN)
def test_broken_pages_take_time_in_proportion(piece):
    # a page of 1 MB that is nothing but broken markup
    page = "<div><p>Text, of, the page.</p>" * 50 + piece * (1_000_000 // len(piece))
    started = time.process_time()
    html.main_text(page)
    assert time.process_time() - started < 30


CLASHING = ("_id", "_hash", "_text_hash", "_drop", "_source", "_finish", "row", "text_hash", "line", "keeper", "rejected_id", "kept_id", "fp", "root", "copies")


def test_stages_keep_columns_of_any_name(spark, small_dir):
    texts = [sentence(i, 60) + "\nSeen on every site.\n" + sentence(i + 50, 60) for i in range(12)] + [None, ""]
    rows = [(i, t, "en", f"s{i % 6}", len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING))
    labels, questions = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("labels", "benchmark"))
    for stage in (
        lambda d: toxicity.drop_toxic(d, labels), lines.drop_spread_lines, simhash.drop_near_duplicates, lambda d: benchmark.drop_leaks(d, questions), mixing.mix_documents,
    ):
        kept = stage(docs)
        assert [c for c in kept.columns if c != "finish"] == docs.columns
        found = kept.collect()
        assert len(found) >= 12 and all(r[c] == f"{c} {r.doc_id}" for r in found for c in CLASHING)
    assert sum("every site" in (r.text or "") for r in lines.drop_spread_lines(docs).collect()) == 1


def test_secrets_use_up_rejected_matches():
    words = secrets.keyword_automaton()
    # made-up credentials
    assert secrets.find_secrets("secret:token:abcdefgh", words) == []
    assert secrets.find_secrets("é API_KEY = 'abc123'", words) == [(2, "assign", 19)]
    assert secrets.find_secrets("x" + "0a" * 12, words) == [(1, "hex", 25)]
    assert secrets.find_secrets("ghp_" + "z" * 36, words) == []


def test_top_k_equals_brute_force(spark):
    vectors = [(i, [math.sin(i * (k + 1)) for k in range(8)]) for i in range(40)] + [(40, None), (41, [None] * 8), (42, [float("nan")] * 8), (43, [math.sin(k + 1) for k in range(8)])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    exact = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.where("vec_id < 40 OR vec_id = 43").collect()}
    got = topk.top_k(table, F.col("vec_id") % 20 == 0, 5).collect()
    for q in (0, 20):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got) if r.query_id == q] == scores


def test_toxicity_on_held_out_documents(spark, small_dir, monkeypatch):
    docs, labels = (spark.read.parquet(f"{small_dir}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = labels.where(toxicity.in_fold(F.col("doc_id"), 5, 0) & F.col("toxic").isNotNull())
    learned = labels.join(judged, "doc_id", "left_anti")

    def said():
        scores = toxicity.score_toxicity(docs, learned).join(judged, "doc_id")
        return {r.toxic: (r.n, r.said) for r in scores.groupBy("toxic").agg(F.count("*").alias("n"), F.count_if(F.col("score") >= 0.5).alias("said")).collect()}

    found = said()
    assert found[1][1] >= 0.85 * found[1][0] and found[0][1] <= 0.01 * found[0][0]
    monkeypatch.setattr(toxicity, "label_model", lambda counts, judged: {v: 0.1 for v in {*counts, *(m for m, _ in judged)}})
    assert said()[1][1] == 0  # the classifier knows only what the label model says
    assert toxicity.score_toxicity(docs.limit(20), labels.limit(0)).count() == 20


def test_label_model_weighs_voters_by_their_agreement():
    # made-up votes: voters 0 to 2 agree on toxic texts, voter 3 fires at random
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.2
    fires = np.where(truth[:, None], rng.random((20_000, 4)) < (0.6, 0.6, 0.6, 0.05), rng.random((20_000, 4)) < (0.01, 0.01, 0.01, 0.05))
    votes = (fires @ (1, 2, 4, 8)).tolist()
    posterior = toxicity.label_model(Counter(votes[2000:]), Counter(zip(votes[:2000], truth[:2000].astype(int).tolist())))
    assert posterior[0] < 0.1 and posterior[8] < 0.5 < posterior[3] and posterior[7] > 0.95
