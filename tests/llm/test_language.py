import itertools
import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents
from tripwise.llm import language


def _speak(lang, n, seed):
    r = random.Random(seed)
    parts = {"xa": ["ka", "to", "mi", "ra"], "yo": ["sch", "ung", "ber", "ein"], "zé": ["é", "eau", "oi", "que"]}[lang]
    return " ".join("".join(r.choice(parts) for _ in range(r.randrange(1, 4))) for _ in range(n))


def test_shares_equal_enumeration():
    r = np.random.default_rng(1)
    score, t = r.normal(size=(2, 4, 3)), r.normal(size=(3, 3))
    got, _ = language.shares(score, t)
    for c in range(2):
        want = np.zeros((4, 3))
        for path in itertools.product(range(3), repeat=4):
            p = np.exp(sum(score[c, i, k] for i, k in enumerate(path)) + sum(t[a, b] for a, b in zip(path, path[1:])))
            want[range(4), path] += p
        assert np.allclose(got[c], want / want.sum(axis=1, keepdims=True))


def test_held_out_and_switched_texts(spark):
    langs = ["xa", "yo", "zé"]
    docs = documents(spark, [_speak(langs[i % 3], 30, i) for i in range(240)] + [None, "", "12 !?", "ka" * 9000],
                     lang=lambda i: langs[i % 3] if i % 10 else None).withColumnRenamed("source", "share")
    model = language.train(docs)
    got = {r.doc_id: r.language for r in language.with_language(docs, model).collect()}
    assert np.mean([got[i].name == langs[i % 3] for i in range(240)]) > .98
    assert [got[i].name for i in (240, 241, 242, 243)] == ["und", "und", "und", "xa"]
    mixed = _speak("xa", 20, 900) + " " + _speak("zé", 20, 901)
    share, _ = next(language.text_shares(pa.array([mixed]), model))
    assert np.mean(share.argmax(axis=1) == [0] * 20 + [2] * 20) > .9
    signs = language.with_language(documents(spark, ["½ ½ ½", "² 3", "½ ka"]), model).collect()
    assert [r.language.name == "und" for r in sorted(signs)] == [True, True, False]
    assert language.train(docs.limit(0)) is None
    assert language.with_language(docs, None).first().language.name == "und"
