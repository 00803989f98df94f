import re

from tests.llm.rows import documents, prose
from tripwise.llm import licenses


def _base(text):
    words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return len(words), len(found), min(found, default=(None,))[0], max(found, default=(None,))[0], ",".join(sorted({x for _, x in found}))


def test_places_and_notices(spark):
    texts = ["Licensed under CC BY-NC 4.0", "cc by cc by CC,by", "All rights reserved. all rights", None, "", "é!cc\nBY",
             prose(50, 1) + " Licensed under the Apache License, Version 2.0. " + prose(5000, 2), "the apache flew under a license",
             "This work is licensed under the GNU General Public License, version 3", "Released under the MIT License", "version 2 0 apache license"]
    docs = documents(spark, [*texts, texts[0]]).withColumnRenamed("lang", "words")
    got = sorted(licenses.license_labels(docs).collect())
    assert [tuple(r[1:6]) for r in got] == [_base(t) for t in [*texts, texts[0]]]
    labels = [r.labels for r in got]
    assert labels[0] == "cc-by,cc-by-nc-4.0" == labels[-1] and labels[6] == "apache-2.0" and labels[9] == "mit"
    assert labels[8] == "gpl,gpl-3.0" and labels[7] == labels[10] == labels[3] == ""
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)
    assert licenses.license_labels(documents(spark, [])).count() == 0
