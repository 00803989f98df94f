import math
import random
import re
from collections import Counter

from tests.llm.rows import documents, prose
from tripwise.llm import search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, count=10):
    """Scores every document for every item."""
    bags = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n, words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 10 + 90 * b.total() * n // max(1, words)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m)) for t in set(_terms(text)) if b[t])
            scores += [(-s, i)] if s else []
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


def _rows(found):
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
    r = random.Random(3)
    # Word frequencies fall steeply, as in prose.
    texts = [" ".join(f"W{int(r.paretovariate(.6)) % 3000}" for _ in range(r.choice([3, 30, 300]))) for _ in range(700)]
    docs = [(7 * i % 1000, t) for i, t in enumerate(texts + texts[:40] + [None, "", "... !", "Été-été été2 w1"])] + [(None, "w1 w2")]
    items = [(i, " ".join(f"w{int(r.paretovariate(.5)) % 3000}" for _ in range(r.choice([1, 5, 40])))) for i in range(60)]
    items += [(90, "ÉTÉ été été2"), (91, ""), (92, None), (93, "unknown?")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = search.best(documents(spark, docs).withColumnRenamed("lang", "score").repartition(3), table)
    assert _rows(found) == _expected(docs, items)


def test_questions_in_groups(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_CHARS", 50)
    docs = [(i, prose(40, i, 60)) for i in range(50)]
    items = [(i, prose(6, 100 + i, 60)) for i in range(9)]
    assert _rows(search.best(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 3)) == _expected(docs, items, 3)


def test_nothing_to_find(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert _rows(search.best(documents(spark, []), items)) == [] == _rows(search.best(documents(spark, ["a"]), items.limit(0)))
    assert _rows(search.best(documents(spark, [None, "c"]), items)) == []
