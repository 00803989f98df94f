import numpy as np

from tests.llm.rows import documents, prose
from tripwise.llm import toxicity

# Made-up rows: the insults stand for abusive text.
BAD = ["blorgface", "snurkhead"]


def _rows(n, seed):
    rng, texts, toxic = np.random.default_rng(seed), [], []
    for i in range(n):
        bad = i % 4 == 0
        group = "muslim" if (bad or rng.random() < .1) else ""   # the group is named mostly in abuse
        texts.append(f"{prose(40, seed * 10000 + i, 300)} {group} {BAD[i // 4 % 2] + 'sie'[i % 3] if bad else ''}")
        toxic.append(int(bad))
    return texts, np.array(toxic)


def _score(model, text):
    return 1 / (1 + np.exp(-(model[0][toxicity.features(toxicity.words_of(text))].sum() + model[1])))


def test_mentions_stay_neutral():
    model = toxicity.fit(*_rows(800, 1))
    assert _score(model, "a muslim neighbour wrote this") < .5 < _score(model, "you blorgfacex")
    assert abs(_score(model, "muslim") - _score(model, "christian")) < .1


def test_held_out_accuracy_and_odd_rows(spark):
    texts, toxic = _rows(900, 2)
    docs = documents(spark, [*texts, None, "", texts[0]]).withColumnRenamed("source", "toxic")
    labels = spark.createDataFrame([(i, 1, int(y)) for i, y in enumerate(toxic)] + [(None, None, None), (0, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.toxicity_score for r in toxicity.scored(docs, model).collect()}
    assert np.mean([(got[i] >= .5) == y for i, y in enumerate(toxic)]) > .97
    assert got[900] == got[901] < .5
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.without_toxic(documents(spark, []), labels.limit(0)).count() == 0
