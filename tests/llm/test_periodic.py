import hashlib
import random
from fractions import Fraction

from tests.llm.rows import documents, prose
from tripwise.llm import periodic


def _runs(words):
    """Every run by trying all periods."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((i, m, q) for (i, m), q in found.items())


def _expected(text):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    runs = _runs(words)
    gone = {k for i, m, q in runs for k in range(i + q, i + m)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    sha = [hashlib.sha256(s.encode()).hexdigest() for s in
           ("".join("%d,%d,%d\n" % r for r in runs), " ".join(w for k, w in enumerate(words) if k not in gone))]
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *sha)


def _texts():
    r = random.Random(5)
    yield from (None, "", " \n\t ", "one", "a " * 23, "a " * 24, "A a " * 30, "é x \x0bé x\t" * 20, prose(300, 1))
    for k in range(150):
        parts = []
        for _ in range(r.randrange(1, 5)):
            unit = [r.choice("abc") for _ in range(r.choice([1, 2, 3, 5, 8, 9, 16, 17, 31, 40]))]
            length = r.randrange(1, 5 * len(unit) + 20)
            parts += (unit * (length // len(unit) + 1))[:length] + [r.choice("abcdef") for _ in range(r.randrange(6))]
        yield r.choice([" ", "\n ", "  "]).join(parts)
    yield " ".join(r.choice("ab") for _ in range(3000))
    yield "x y " * 20_000 + prose(50, 2)


def test_runs_equal_all_periods(spark):
    texts = list(_texts())
    got = {r[0]: tuple(r)[1:] for r in periodic.run_digest(periodic.with_runs(documents(spark, texts[:-1]))).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts[:-1])}
    long = periodic.with_runs(documents(spark, texts[-1:])).first()
    assert [tuple(x) for x in long.runs] == [(0, 40_000, 2)] and long.collapsed == "x y " + prose(50, 2)


def test_tables_with_other_columns(spark):
    docs = documents(spark, [(3, "a b c " * 9), (3, "a b c " * 9), (None, None)]).withColumnsRenamed({"lang": "runs", "source": "collapsed"})
    got = periodic.with_runs(docs, keep=("doc_id", "text")).collect()
    assert sorted((r.doc_id or 0, r.words, len(r.runs), r.collapsed) for r in got) == [(0, 0, 0, ""), (3, 27, 1, "a b c"), (3, 27, 1, "a b c")]
    assert periodic.with_runs(documents(spark, [])).collect() == []
