"""Made-up rows for the tests of document operators."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    """One row per text (or per (doc_id, text)) with the columns of a document table."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    source, lang = more.get("source", lambda i: "web"), more.get("lang", lambda i: "en")
    return spark.createDataFrame([(i, t, lang(i), source(i), None if t is None else len(t)) for i, t in rows], COLUMNS)


def prose(n, seed, vocabulary=4000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def edited(text, share, seed):
    """``text`` with about ``share`` of its words replaced."""
    r = random.Random(seed)
    return " ".join(f"x{r.randrange(10**9)}" if r.random() < share else w for w in text.split())
