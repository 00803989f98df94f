from collections import defaultdict

from tests.llm.rows import documents, prose
from tripwise.llm import mixing


def _targets(sizes):
    """The budgets as stated: share, stop at three times the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    out, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= 3 * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        free -= over
    return out


def test_budgets_are_met(spark):
    names = ["a", "b", "c", "é", None, "z"]
    texts = [prose(5 + i * 7 % 90, i) for i in range(900)] + [None, "", "one"]
    docs = documents(spark, texts, source=lambda i: names[min(5, (i or 0) % 23)] if i % 3 else "b")
    rows = mixing.mix(docs.withColumnRenamed("lang", "target_lang")).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.size == len((r.text or "").split())
    want = _targets(sizes)
    assert len(rows) == len(texts)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 50
        assert len({r.copies for r in rows if r.source == s}) <= 2
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)


def test_no_documents_and_no_words(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
    assert [r.copies for r in mixing.mix(documents(spark, [None, ""])).collect()] == [0, 0]
