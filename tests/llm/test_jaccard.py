import re
from collections import defaultdict

from tests.llm.rows import documents, edited, prose
from tripwise.llm import jaccard


def _brute(rows):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = defaultdict(lambda: 10**9)
    for i, (d, _) in enumerate(rows):
        least[top(i)] = min(least[top(i)], d)
    return sorted((d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(rows))


def test_components_equal_brute_force(spark):
    base = [prose(120, k) for k in range(6)]
    shared = prose(40, 99)
    texts = [edited(b, e / 400, 100 * k + e) for k, b in enumerate(base) for e in range(25)]
    texts += [shared + " " + prose(60, 500 + k) for k in range(30)]
    texts += [base[0], base[0].upper(), "one two", "One TWO", "one two three", "", None, " \n ", "é É", "É é"]
    texts += [prose(30, 7) + " " + prose(20, 1000 + k, 5) for k in range(10)] + [prose(30000, 3), prose(30000, 3) + " end"]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    got = jaccard.near_duplicates(documents(spark, rows).repartition(5).withColumnRenamed("source", "node")).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows)


def test_chain_of_links_is_one_component(spark):
    words = [f"c{i}" for i in range(300)]
    rows = [(i, " ".join(words[4 * i:4 * i + 100])) for i in range(40)]
    got = sorted(tuple(r) for r in jaccard.near_duplicates(documents(spark, rows)).collect())
    assert got == _brute(rows) and len({r[2] for r in got[:40]}) < 10


def test_text_within_a_longer_one_is_linked(spark):
    texts = []
    for k in range(12):
        b = prose(104, 300 + k, 10**6)
        texts += [b, b + " " + prose(10 + k, 400 + k, 10**6)]
        b = prose(104, 500 + k, 10**6)
        texts += [b, prose(10 + k, 600 + k, 10**6) + " " + b]
    rows = list(enumerate(texts))
    got = sorted(tuple(r) for r in jaccard.near_duplicates(documents(spark, rows)).collect())
    assert got == _brute(rows) and len({r[2] for r in got}) == 24


def test_short_text_without_its_last_word_is_linked(spark):
    texts = [" ".join(prose(11, 700 + k, 10**6).split()[:n]) for k in range(20) for n in (11, 10)]
    rows = list(enumerate(texts))
    got = sorted(tuple(r) for r in jaccard.near_duplicates(documents(spark, rows)).collect())
    assert got == _brute(rows) and len({r[2] for r in got}) == 20


def test_empty_null_and_repeated_rows(spark):
    assert jaccard.near_duplicates(documents(spark, [])).collect() == []
    text = prose(20, 1)
    docs = documents(spark, [(5, text), (5, text), (9, text), (None, text), (None, None), (7, None), (7, None)])
    got = {(r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {(5, 5), (9, 5), (None, 5), (None, None), (7, 7)}
    kept = jaccard.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text is None) for r in kept.collect()) == [(-1, False), (-1, True), (5, False), (7, True), (7, True)]
