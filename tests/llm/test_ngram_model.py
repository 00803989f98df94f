import math
from collections import Counter

from tests.llm.rows import documents, prose
from tripwise.llm import ngram_model


def test_scores_equal_direct_sums(spark):
    texts = [prose(5 + i % 40, i, 30) for i in range(80)] + ["The the THE", "", None, "unseen", prose(9000, 5, 50)]
    split = [(t or "").lower().split() for t in texts]
    pairs = [Counter(zip([None, *w], w)) for w in split]
    every, single = sum(pairs, Counter()), Counter(x for w in split for x in w)
    size = sum(single.values())
    got = {r.doc_id: r for r in ngram_model.scores(documents(spark, texts).repartition(3).withColumnRenamed("lang", "a")).collect()}
    for i, w in enumerate(split):
        total = 0.0
        for (a, b), n in pairs[i].items():
            others = every[a, b] - n
            total += n * (math.log(others / single[a]) if a and others else math.log(single[b] / size * (ngram_model.BACKOFF if a else 1)))
        assert got[i].n_words == len(w)
        assert (got[i].score is None) if not w else abs(got[i].score - total / len(w)) < 1e-9
    assert ngram_model.scores(documents(spark, [])).count() == 0
