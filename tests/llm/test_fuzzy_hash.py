import hashlib
import random
import statistics

from tests.llm.rows import documents, prose
from tripwise.llm import fuzzy_hash as f


def _common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        old = row[:]
        for j, y in enumerate(b, 1):
            row[j] = old[j - 1] + 1 if x == y else max(old[j], row[j - 1])
    return row[-1]


def test_common_length_equals_table():
    r = random.Random(1)
    for _ in range(100):
        a, b = ("".join(r.choice("abcd") for _ in range(r.randrange(0, 70))) for _ in range(2))
        assert f.common_length(a, b) == _common(a, b)


def test_every_document_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(f, "GROUP_ROWS", 7)
    rows = [(i * i - 40, prose(20 + 13 * i % 400, i)) for i in range(60)] + [(-3, None), (-2, ""), (-5, "é" * 50), (None, "no id")]
    got = {r.doc_id: r for r in f.fingerprints(documents(spark, rows).repartition(4).withColumnRenamed("lang", "group")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (i, t), (_, o) in zip(order, order[1:] + order[:1]):
        e = f.edited(t or "", o or "")
        assert got[i].edited_sha256 == hashlib.sha256(e.encode()).hexdigest() and got[i].n_chars == len(t or "")
        assert got[i].near_next == f.likeness(f.fingerprint(t), f.fingerprint(o))
        assert got[i].edited_fingerprint == f.fingerprint(e)
    long = [got[i] for i, t in rows if len(t or "") > 600]
    assert min(r.near_edited for r in long) > .5 > .35 > statistics.mean(r.near_next for r in long)


def test_few_and_repeated_documents(spark):
    assert f.fingerprints(documents(spark, [])).collect() == []
    assert f.fingerprints(documents(spark, ["only one"])).first().near_next == 1.0
    got = f.fingerprints(documents(spark, [(4, "a b c"), (4, "a b c"), (4, "x"), (2, "y")])).collect()
    assert sorted(r.doc_id for r in got) == [2, 4, 4, 4]


def test_ids_of_any_density(spark, monkeypatch):
    monkeypatch.setattr(f, "GROUP_ROWS", 5)
    r = random.Random(9)
    hashes = [r.randrange(-2**63, 2**63) for _ in range(60)]
    for ids in (hashes, [*range(60), 2**62], [-2**63, 2**63 - 1, 0]):
        rows = [(i, prose(30, k)) for k, i in enumerate(ids)]
        got = {x.doc_id: x.near_next for x in f.fingerprints(documents(spark, rows)).collect()}
        order = sorted(rows, reverse=True)
        assert got == {i: f.likeness(f.fingerprint(t), f.fingerprint(o)) for (i, t), (_, o) in zip(order, order[1:] + order[:1])}
