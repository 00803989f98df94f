import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from tripwise.llm import tokens
from tripwise.llm.wavelet import WaveletMatrix

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["Hello world", "", None, "a  b   c\n\n\nd \t e ", " <|endoftext|>  x", "don't we'll 12 3²³ \x1c q\x85r  s",
         "日本語 text 😀😀", "   ", "\n", prose(9000, 1), "word " * 4000 + "x" * 5000]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_matrix_answers_like_an_array(n):
    ids = np.random.default_rng(n).integers(0, 50, n).astype(np.uint32) ** 2
    m = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 12).to_bytes())
    assert (m.tokens() == ids).all()
    for i in range(0, n, 97):
        t = int(ids[i])
        assert m[i] == t and m.rank(t, i) == (ids[:i] == t).sum() and m.select(t, m.rank(t, i)) == i
    assert m.rank(3, n) == 0 and m.rank(1 << 13, n) == 0
    with pytest.raises(IndexError):
        m.select(3, 0)


def test_spans_equal_whole_encoding(spark, tmp_path):
    rows = [(7 * i % 11, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (3, "again"), (None, "no id")]
    shards = tokens.write_shards(documents(spark, rows).repartition(3), FILE, f"{tmp_path}/t", shard_tokens=3000)
    t = Tokenizer.from_file(FILE)
    expected, start = [], 0
    whole = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    ids = {}
    for d, x in whole:
        i = np.array([*t.encode(x or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((d, len(i), zlib.crc32(i.tobytes())))
        ids.setdefault(d, i)
    got = sorted(tokens.document_spans(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [r[0] for r in expected]
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == sorted((a or -1, b, c) for a, b, c in expected)
    for r in got:
        assert r.start == start
        start += r.n_tokens
    places = {(r.doc_id, r.position) for r in tokens.occurrences(shards, int(ids[0][0])).collect()}
    assert places >= {(0, int(p)) for p in np.flatnonzero(ids[0] == ids[0][0])}


def test_no_documents(spark, tmp_path):
    assert tokens.document_spans(tokens.write_shards(documents(spark, []), FILE, f"{tmp_path}/t")).collect() == []
