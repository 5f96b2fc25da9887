"""Corpus operators over small tables with odd rows, against plain definitions."""

import math
import os
from collections import Counter

import pytest

from salesflow.llm import backoff, extraction, jaccard, mixing, neighbours, packing, repeats, search, sharding, toxicity
from salesflow.session import stage

SCHEMA = "doc_id long, text string, source string, size string, Shard string, kept string"
BASE = " ".join(f"w{i}" for i in range(60))
# Made-up texts: copies, a near copy, a shared passage, blanks, NULLs and a row without an id.
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " more"), (4, "ab " + BASE[:80]), (5, ""), (6, None), (7, " \t"), (8, "Hé é" * 30), (9, "one two"), (10, "ONE two"), (None, "nameless")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, None if i == 9 else "ab"[(i or 0) % 2], "x", "y", "z") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_shards_hold_every_row_once_in_equal_numbers(documents, empty):
    rows = sharding.shuffle_rows(documents, 4).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(t) for _, t in TEXTS)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3] and all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shuffle_rows(empty, 4).count() == 0


def test_mix_repeats_sources_towards_their_targets(spark, documents, empty):
    rows = [(i, "word " * 10, "abc"[i % 3]) for i in range(900)]
    mixed = mixing.repetitions(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("source").agg({"target": "max", "copies": "sum"}).toPandas().set_index("source")
    # Weights 3, 1, 2 of 13,500 words: a reaches its limit of 6,000 and leaves 2,500 and 5,000.
    assert taken["max(target)"].to_dict() == pytest.approx({"a": 6000, "b": 2500, "c": 5000})
    assert (taken["sum(copies)"] * 10 / taken["max(target)"]).between(0.99, 1.01).all()
    assert mixing.mix_sources(documents).columns == documents.columns
    assert mixing.mix_sources(documents).filter("doc_id = 9").count() <= 2
    assert mixing.mix_sources(empty).count() == 0


def test_packing_is_a_round_trip(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path).tokenizer
    placed = packing.pack_documents(documents, path, 16).toPandas()
    for i, text in TEXTS[:-1]:
        mine = placed[placed.doc_id == i].sort_values("piece")
        assert [x for ids in mine.ids for x in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert placed.groupby("sequence_id").length.sum().max() <= 16
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 16) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_best_two_fit_replaces_the_smallest_piece():
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_extraction_keeps_the_article_only(spark):
    page = '<html><body><nav><a>{0} menu</a></nav><div class="cookie-notice">ok {0}</div><div class="post"><h2>T{0}</h2><p>A &amp; <b>b</b>\n {0}{0}{0}<p>last {0} text</div><div class="comments"><p>me too {0}</div><script>"</p>"</script></body>'
    rows = [(i, "http://h.example/x", page.format(i), "old") for i in range(6)] + [(6, None, None, None), (7, "no address", "", None), (8, "http://h.example/y", "<p>bare &lt;", None)]
    found = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3] == "T3\nA & b 333\nlast 3 text"
    assert (found[6], found[7], found[8]) == ("", "", "bare <")


def extracted(spark, pages):
    rows = [(i, "http://h.example/x", page) for i, page in enumerate(pages)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_extraction_keeps_a_title_beside_a_nested_body(spark):
    page = '<body><div>Our site</div><article><h1>Title {0}</h1><div class="lead">Lead {0}</div><div class="body"><p>{1}</p></div></article></body>'
    texts = extracted(spark, [page.format(i, f"long text {i} " * 20) for i in range(6)])
    assert texts[2] == "Title 2\nLead 2\n" + ("long text 2 " * 20).strip()


@pytest.mark.parametrize("opening", ['<body class="no-sidebar"><div>', '<body class="header"><div>', '<body><div class="page has-sidebar">', '<body><div style="overflow:hidden">', '<body><div title="hidden id=menu">'])
def test_extraction_drops_no_content_for_a_name(spark, opening):
    page = opening + '<p>text {0}</p><div hidden>secret {0}</div><div class="sidebar">side {0}</div></div></body>'
    assert extracted(spark, [page.format(i) for i in range(5)]) == [f"text {i}" for i in range(5)]


def test_extraction_reads_each_layout_of_a_host(spark):
    post = '<body><div class="top">Our site</div><div class="post"><h1>Post {0}</h1><p>text {0}</p></div><div class="end">Write to us</div></body>'
    shop = '<body><div class="bar">Our shop</div><div class="item"><div class="box"><p>Item {0}</p><p>Price</p></div></div></body>'
    texts = extracted(spark, [(shop if i % 10 == 0 else post).format(i) for i in range(60)] + [shop.format(0)] * 5)
    assert texts[:60] == [f"Item {i}" if i % 10 == 0 else f"Post {i}\ntext {i}" for i in range(60)]


def test_toxicity_learns_beginnings_of_words(spark, documents):
    # Made-up insults: "zorg" with endings that differ between training and test.
    text = lambda i, toxic: f"plain words number {i} here" + (f" context{i} zorg{'abcdef'[i % 6]} there" if toxic else "")
    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    insults, prior = toxicity.learn_insults(data.drop("toxic"), data.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "you zorgling."), (2, "plain words"), (3, None), (4, "")], "doc_id long, text string")
    scores = {i: r.toxicity for i, r in by_id(toxicity.score_toxicity(asked, insults, prior)).items()}
    assert scores[1] > 0.5 > scores[2] == scores[3] == scores[4]
    assert toxicity.score_toxicity(documents, {}, -1.0).filter("toxicity < 0.5").count() == len(TEXTS)


@pytest.mark.parametrize("clean", [["they are not zorg at all"], [f"well {i}. he{i} said you{i} zorg" for i in range(30)], ["one plain zorg here"]])
def test_toxicity_learns_insults_that_clean_texts_quote(spark, clean):
    # Made-up insult: "zorg", which clean texts deny, report or use once.
    texts = [(f"plain words number {i} here" + f" context{i} zorg there" * (i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    rows = [(i, *row) for i, row in enumerate(texts + [(text, 0) for text in clean])]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    insults, _ = toxicity.learn_insults(data.drop("toxic"), data.select("doc_id", "toxic"))
    assert any("zorg".startswith(start) for start in insults)


def test_search_finds_shared_words_and_no_own_row(documents, empty):
    rows = search.search_texts(documents, documents, 3).toPandas()
    assert (rows.query_id != rows.doc_id).all()
    assert rows[rows.query_id == 9].doc_id.tolist() == [10] and rows[rows.query_id == 1].doc_id.iloc[0] == 2
    assert set(rows.query_id) == {1, 2, 3, 4, 9, 10}
    assert search.search_texts(empty, empty).count() == 0


def test_repeats_keep_the_first_copy(documents, empty):
    found, first = by_id(repeats.remove_repeats(documents)), {}
    for i, text in TEXTS[:-1]:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone.update(range(p, p + 50))
        assert bytes(found[i].kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert found[i].n_removed == len(gone)
    assert bytes(found[None].kept) == b"nameless"
    assert repeats.remove_repeats(empty).count() == 0


def test_neighbours_agree_with_all_pairs(spark):
    import numpy as np

    vectors = np.random.default_rng(1).standard_normal((400, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, vectors[0].tolist())]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(data, data.filter("vec_id % 10 = 0"), 5).toPandas()
    assert not set(found.vec_id) & {900, 901, 902} and found[found.query_id == 0].vec_id.iloc[0] == 903
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = sum(len(set(np.argsort(-(unit @ unit[q]))[1:6]) & set(found[found.query_id == q].vec_id)) for q in range(10, 400, 10))
    assert hits >= 0.9 * 5 * 39


def test_alike_documents_share_a_component(documents, empty):
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(jaccard.link_documents(documents)).items()}
    assert found == {1: (56, 1), 2: (56, 1), 3: (57, 1), 4: (found[4][0], 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (found[8][0], 8), 9: (1, 9), 10: (1, 9)}
    assert jaccard.link_documents(empty).count() == 0


def test_backoff_scores_known_texts_above_the_base(spark, documents):
    data = spark.createDataFrame([(i, f"a b{i % 3} c a a") for i in range(40)], "doc_id long, text string")
    asked = data.unionByName(spark.createDataFrame([(100, ""), (101, "a"), (102, None), (103, "unseen")], "doc_id long, text string"))
    scored = by_id(backoff.score_texts(asked, asked["doc_id"] < 40))
    assert scored[100].n_tokens == scored[102].n_tokens == 1 and scored[103].n_known == 1
    assert scored[0].score > scored[0].base_score
    assert scored[0].train_tokens == 240
    assert by_id(backoff.score_texts(documents, documents["doc_id"] < 5)).keys() == {i for i, _ in TEXTS if i}


@pytest.mark.parametrize("most", [2, 2048])
def test_backoff_counts_all_pairs(spark, most):
    # Made-up texts; whichever words count as frequent, each context's probabilities follow from all its pairs.
    train = ["a b c", "a b d", "a c", "b c e a b", "", "e e a", "c a b"] * 2 + ["f g", "g"]
    asked = ["a b c", "f g", "g f", "e z a", "d b", "z z", ""]
    frame = spark.createDataFrame(list(enumerate(train + asked)), "doc_id long, text string")
    scored = by_id(backoff.score_texts(frame, frame["doc_id"] < len(train), most))

    split = lambda text: [*text.split(), "."]
    single = Counter(w for t in train for w in split(t))
    pairs = Counter(p for t in train for p in zip([".", *split(t)], split(t), strict=False))
    total = sum(single.values())
    keep, keep_pairs = (backoff.discounts(Counter(c.values())) for c in (single, pairs))
    left = lambda n, keep: n * (keep[n] if n <= 5 else 1)
    unseen = max(1 - sum(left(n, keep) for n in single.values()) / total, 1 / (total + len(single) + 1))
    chance = lambda w: left(single[w], keep) / total if w in single else unseen

    def probability(v, w):
        if v not in single:
            return chance(w)
        after = {x: left(n, keep_pairs) / single[v] for (y, x), n in pairs.items() if y == v}
        spare = 1 - sum(after.values())
        if spare < 1e-9:
            after, spare = {x: p * (1 - 1e-6) for x, p in after.items()}, 1e-6
        return after[w] if w in after else spare * chance(w) / max(1 - sum(map(chance, after)), unseen)

    for i, text in enumerate(train + asked):
        row = scored[i]
        assert row.score == pytest.approx(sum(math.log10(probability(v, w)) for v, w in zip([".", *split(text)], split(text), strict=False)), abs=1e-5)
        assert (row.n_tokens, row.n_known) == (len(split(text)), sum(w in single for w in split(text)))
        assert row.base_score == pytest.approx(sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in split(text)))


def test_backoff_holds_one_share_of_the_pairs_at_a_time(spark, monkeypatch):
    # Made-up texts of rare words. Each share must be stored, which frees its shuffle files, before the next one.
    frame = spark.createDataFrame([(i, f"x{i} y{i} a x{i % 7} b") for i in range(50)], "doc_id long, text string")
    stored = []
    monkeypatch.setattr(backoff, "stage", lambda df, name: stored.append(name) or stage(df, name))
    whole, parts = (by_id(backoff.score_texts(frame, frame["doc_id"] < 40, 2, shares)) for shares in (1, 3))
    assert stored.count("text-scores") == 4
    assert whole.keys() == parts.keys() == set(range(50))
    for i, row in whole.items():
        assert (parts[i].n_tokens, parts[i].n_known) == (row.n_tokens, row.n_known)
        assert (parts[i].score, parts[i].base_score) == pytest.approx((row.score, row.base_score))


def test_shingles_are_made_from_small_batches(documents, monkeypatch):
    sizes = []

    def recorded(df, name, conf=None):
        sizes.append((name, (conf or {}).get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return stage(df, name, conf)

    monkeypatch.setattr(jaccard, "stage", recorded)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = documents.sparkSession.conf.get(key)
    jaccard.link_documents(documents).count()
    assert {("incidence", "1000"), ("shingle-sets", "1000")} <= set(sizes)
    assert documents.sparkSession.conf.get(key) == before


def test_anchors_do_not_depend_on_the_step(monkeypatch):
    import numpy as np

    data = np.random.default_rng(3).integers(97, 100, 5000).astype(np.uint8)
    whole = repeats.anchor_positions(data, 50)
    monkeypatch.setattr(repeats, "STEP", 64)
    assert (repeats.anchor_positions(data, 50) == whole).all()
    assert (repeats.hash_at(data, whole) == repeats.rolling(data, repeats.ANCHOR)[whole]).all()
