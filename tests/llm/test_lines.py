"""Line deduplication against a plain definition, with documents that come and go."""

import hashlib
import random

import numpy as np
import pytest

from salesflow.llm import cuckoo, lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts: shared lines in other case and spacing, short ones, blanks, NULLs and a very long text.
TEXTS = {
    4: "a first line of text\nshort\n\n  A FIRST line of text \r\nÉcole ÉCOLE line",
    7: "A first line of text\nshort\nits own last line",
    -3: "école ÉCOLE line\nÉcole ÉCOLE line\n",
    9: None,
    10: "",
    11: "\n \n",
    12: "\n".join(f"long text line {i % 7000}" for i in range(20_000)),
    13: "long text line 6999\nlong text line 7000\nten chars.\nTen Chars.",
    14: "Ten chars.",
}


def expected(texts):
    first, found = {}, {}
    for doc_id, text in sorted(texts.items()):
        every = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in every]
        kept = [line for line, key in zip(every, keys, strict=True) if len(key) < 10 or first.setdefault(key, doc_id) == doc_id]
        found[doc_id] = (len(every), len(every) - len(kept), "\n".join(kept))
    return found


def frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def cleaned(documents, index):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in lines.drop_repeated_lines(documents, index).collect()}


def test_all_documents_of_a_folder(spark, scratch):
    frame(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in lines.deduplicate_lines(spark, scratch).collect()}
    assert found == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in expected(TEXTS).items()}


def test_deleted_documents_give_their_lines_back(spark):
    pool = [f"line number {i} of the pool" for i in range(40)]
    draw = random.Random(5)
    texts = {i: "\n".join(draw.choices(pool, k=6)) for i in range(60)}
    early, late = ({i: t for i, t in texts.items() if (i % 3 == 0) == part} for part in (False, True))
    index = lines.add_documents(lines.new_index(spark, 3), frame(spark, early))
    index = lines.add_documents(index, frame(spark, late))
    assert cleaned(frame(spark, texts), index) == expected(texts)

    gone = {i: t for i, t in texts.items() if i < 20}
    left = {i: t for i, t in texts.items() if i >= 20}
    index = lines.delete_documents(index, frame(spark, gone).select("doc_id"))
    assert cleaned(frame(spark, left), index) == expected(left)
    index = lines.add_documents(index, frame(spark, gone))
    assert cleaned(frame(spark, texts), index) == expected(texts)


def test_other_columns_and_rows_without_an_id_stay(spark):
    rows = [(1, "the same long line", "x", 5), (None, "the same long line", "y", 6), (2, "the same long line", "z", 7), (2, "the same long line", "z", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int")
    index = lines.add_documents(lines.new_index(spark, 2), documents)
    found = lines.drop_repeated_lines(documents, index)
    assert found.columns == ["doc_id", "text", "key", "kept", "n_lines", "n_dropped"]
    assert sorted((r.key, r.kept) for r in found.collect()) == [("x", rows[0][1]), ("y", rows[0][1]), ("z", ""), ("z", "")]
    assert lines.drop_repeated_lines(documents.limit(0), lines.new_index(spark, 2)).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_cuckoo_filter_counts_and_forgets(parts):
    draw = np.random.default_rng(2)
    mark = draw.integers(1, 1 << 32, 20_000, dtype=np.uint64).astype(np.uint32)
    table = cuckoo.empty()
    for part in np.array_split(mark, parts):
        table = cuckoo.insert(table, part)
    table = cuckoo.insert(table, mark[:5000])
    assert (cuckoo.count(table, mark[:5000]) >= 2).all() and (cuckoo.count(table, mark) >= 1).all()
    table = cuckoo.remove(table, np.repeat(mark[:8000], 2))
    assert (cuckoo.count(table, mark[8000:]) >= 1).all() and (cuckoo.count(table, mark[:8000]) > 0).mean() < 0.01
