"""Corpus operators on input that is odd, large or named like their own columns."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from salesflow.llm import extraction, jaccard, mixing, neighbours, repeats, search, sharding


@pytest.mark.parametrize("page, text", [
    ("<div>" * 3000 + "deep", "deep"),
    ("a <b " * 20_000, ("a <b " * 20_000).strip()),
    ("<p title=don't>one</p><p>two don't</p>", "one\ntwo don't"),
    ('<div class="post comments-open"><p>text</p></div>', "text"),
    ('<div class="page header-fixed"><h1>Title</h1><p>text</p></div>', "Title\ntext"),
    ('<div class="share-price"><article>text</article></div>', "text"),
    ("<form><nav>menu</nav><div>text of the page</div></form>", "text of the page"),
    ("<article><header><h1>Title</h1></header><p>text</p></article>", "Title\ntext"),
    ('<header>Site</header><p>text of the page</p><div class="comments"><article>me</article></div><div class="comment-list">too</div><form>Name</form>', "text of the page"),
])
def test_odd_pages_keep_their_article(page, text):
    assert "\n".join(extraction.read(f"<body>{page}</body>")[3]) == text


def test_links_between_all_kinds_of_ids(spark):
    # Made-up texts in several partitions: each is 60 words of one of 12 bases with up to 4 words changed.
    draw = random.Random(3)
    bases = [[f"b{b}w{i}" for i in range(60)] for b in range(12)]
    texts = {}
    for doc_id in [*range(-40, 40), -(2**63), 2**63 - 1]:
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = f"x{draw.randrange(1000)}"
        texts[doc_id] = " ".join(words)
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component, before = {i: i for i in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = min(component[a], component[b])
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(documents).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_matrix_of_billions_of_rows():
    blocks = np.full(40, 70_000_000)
    matrix = sharding.communication_matrix(blocks, 3, 1)
    assert (matrix.sum(1) == blocks).all() and matrix.sum(0).max() - matrix.sum(0).min() <= 1
    spread = (matrix[:20] - blocks[0] / 3) / math.sqrt(blocks[0] * 2 / 9)
    assert 0.5 < spread.std() < 1.5


def test_large_draws_have_the_law_of_independent_ones():
    # 40 rows out of two billion: as good as 40 independent draws.
    draw = np.random.default_rng(5)
    found = [sharding.hypergeometric(draw, 1_400_000_000, 600_000_000, 40) for _ in range(20_000)]
    assert np.mean(found) == pytest.approx(28, abs=0.1) and np.std(found) == pytest.approx(math.sqrt(40 * 0.7 * 0.3), abs=0.1)


def test_columns_named_like_work_columns_stay(spark):
    rows = [(i, "one two three " * 10 + str(i % 5), "ab"[i % 2], f"s{i}", i, -1.5, [i]) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copies int, target double, text_id array<int>")
    own = {r.doc_id: tuple(r) for r in documents.collect()}
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns and all(own[r.doc_id] == tuple(r) for r in mixed.collect())
    cleaned = repeats.remove_repeats(documents)
    assert cleaned.columns == [*documents.columns, "kept", "n_removed", "n_spans"]
    assert all(own[r.doc_id] == tuple(r)[:7] for r in cleaned.collect())


def test_cosines_of_very_large_vectors(spark):
    vectors = {0: [1e200, 0.0], 1: [1e200, 1e200], 2: [3e-200, 0.0], 3: [0.0, 5.0]}
    data = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = [(r.vec_id, r.score) for r in neighbours.nearest(data, data.filter("vec_id = 0"), 3).orderBy("rank").collect()]
    assert found == [(2, 1.0), (1, pytest.approx(math.sqrt(0.5))), (3, 0.0)]


def test_search_ranks_equal_scores_by_id_over_all_shards(spark, monkeypatch):
    # Made-up texts, each stored several times, in shards of about 9 rows; queries in several blocks.
    monkeypatch.setattr(search, "SHARD_BYTES", 500)
    monkeypatch.setattr(search, "QUERY_TERMS", 100)
    draw = random.Random(8)
    pool = [" ".join(draw.choices([f"w{i}" for i in range(40)], k=draw.randint(3, 30))) for _ in range(30)]
    texts = {i: draw.choice(pool) for i in range(150)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = search.search_texts(documents, documents.filter("doc_id < 20"), 12).orderBy("query_id", "rank").collect()

    counts = {i: Counter(t.split()) for i, t in texts.items()}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    holding = Counter(w for c in counts.values() for w in c)
    rarity = {w: math.log1p((len(texts) - n + 0.5) / (n + 0.5)) for w, n in holding.items()}

    def score(query, doc):
        length = sum(doc.values())
        return sum(query[w] * rarity[w] * doc[w] * 2.2 / (doc[w] + 1.2 * (0.25 + 0.75 * length / mean)) for w in sorted(query) if w in doc)

    for query in range(20):
        ranked = sorted(((-round(score(counts[query], doc), 9), i) for i, doc in counts.items() if i != query and counts[query].keys() & doc.keys()))[:12]
        assert [(-round(r.score, 9), r.doc_id) for r in found if r.query_id == query] == ranked
