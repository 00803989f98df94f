import random

from tests.llm.rows import documents, prose
from tripwise.llm import decontaminate as d


def _distance(item, text):
    """Least edit distance of the item to any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        old, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (a != b))
    return min(row)


def test_bit_parallel_distance_equals_table():
    r = random.Random(3)
    for _ in range(60):
        item, text = ("".join(r.choice("abc ") for _ in range(n)) for n in (r.randrange(1, 90), r.randrange(0, 120)))
        assert d.Item(item).best(text)[0] == _distance(item, text)


def test_finds_every_copy_within_the_budget(spark):
    items = [prose(25, k) for k in range(5)]
    r, texts = random.Random(1), []
    for k in range(60):
        copy = list(items[k % 5])
        for _ in range(r.randrange(0, 16)):
            copy[r.randrange(len(copy))] = r.choice(["", "q", "zz"])
        texts.append(prose(30, 100 + k) + ", " + "".join(copy).upper() + ".\n" + prose(30, 200 + k))
    texts += [prose(500, 9), None, "", items[0][:30]]
    bench = spark.createDataFrame([*enumerate(items), (7, "w1"), (None, items[0]), (8, None)], "item_id long, text string")
    got = {(x.doc_id, y.item_id) for x in d.with_leaks(documents(spark, texts), bench).collect() for y in x.leaks}
    want = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items)
            if _distance(item, d.normalized(t)) <= len(item) * d.ERROR_PERCENT // 100}
    short = {(i, 7) for i, t in enumerate(texts) if "w1" in d.normalized(t).split()}
    assert {x for x in got if x[1] == 7} == short
    got -= short
    assert got == want and 20 < len(want) < 60
    assert d.without_leaks(documents(spark, texts), bench).count() == len(texts) - len({i for i, _ in want | short})
    assert d.without_leaks(documents(spark, texts), bench.limit(0)).count() == len(texts)


def test_short_items_are_found_as_whole_words(spark):
    texts = ["So: who wrote Emma?", "Who wrote Emmanuel", "sawho wrote emma", "who wrote emmy", "who wrote emmas; WHO  wrote Emma", None, ""]
    bench = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "?!")], "item_id long, text string")
    got = {x.doc_id: [tuple(y) for y in x.leaks] for x in d.with_leaks(documents(spark, texts), bench).collect() if x.leaks}
    assert got == {0: [(1, 3, 0)], 4: [(1, 16, 0)]}


def test_short_items_allow_few_edits(spark):
    item = "the quick brown fox jumps over the dog"  # 38 characters: two edits
    texts = [f"So {item}.", item.replace("brown", "brwn"), item.replace("quick", "slow"), f"xy{item}zz", "the fox"]
    got = {x.doc_id: x.leaks[0].distance for x in d.with_leaks(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string")).collect() if x.leaks}
    assert got == {0: 0, 1: 1, 3: 2}  # each joined neighbour is an edit
