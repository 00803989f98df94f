"""Finding benchmark items inside documents, copying errors included.

With at most k edits between an item and its copy, one of any k + 1 pieces of the item
survives unchanged. All pieces are searched in one pass over each text; where one is
found, the whole item is compared with its surroundings by bit-parallel edit distance.
The spaces around a short item count as part of it, so that it is not found inside other words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.work import packed

ERROR_PERCENT = 6             # edits allowed per 100 characters of an item
LEAST_CHARS = 40              # shorter items are searched with the spaces around them
BLOCK_CHARS = 4_000_000       # items that are searched at once

_WORD = re.compile(r"\w+")
FOUND = "array<struct<item_id:bigint,start:int,distance:int>>"


def normalized(text: str | None) -> str:
    """Lower-case words with one space between them."""
    return " ".join(_WORD.findall((text or "").lower()))


class Item:
    def __init__(self, text: str, errors: int = 0):
        self.text, self.errors = text, errors
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        cuts = np.linspace(0, len(self.text), self.errors + 2).astype(int).tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield a, self.text[a:b]

    def best(self, window: str) -> tuple[int, int]:
        """Least edit distance of the item to any part of ``window``, and where that part ends."""
        m = len(self.text)
        full, top = (1 << m) - 1, 1 << (m - 1)
        up, down, now, least, end = full, 0, m, m, 0
        for i, c in enumerate(window, 1):
            eq = self.masks.get(c, 0)
            x = eq | down
            flat = (((eq & up) + up) ^ up) | eq
            more, less = down | ~(flat | up) & full, up & flat
            now += bool(more & top) - bool(less & top)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(x | more) & full, more & x
            if now < least:
                least, end = now, i
        return least, end


class Finder:
    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, Item(f" {t} " if len(t) < LEAST_CHARS else t, len(t) * ERROR_PERCENT // 100)) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            for at, piece in item.pieces():
                places.setdefault(piece, []).append((k, at))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, start in the normalized text, distance) of the best copy of each item found."""
        text, starts = f" {normalized(text)} ", {}
        for end, (size, where) in self.pieces.iter(text):
            for k, at in where:
                starts.setdefault(k, set()).add(end + 1 - size - at)
        out = []
        for k, at in starts.items():
            item_id, item = self.items[k]
            best, done = (item.errors + 1, 0), None
            for start in sorted(at):
                if done is not None and start <= done:
                    continue  # its surroundings were just compared
                done = start + item.errors
                low = max(0, start - item.errors)
                distance, end = item.best(text[low:done + item.errors + len(item.text)])
                best = min(best, (distance, max(0, low + end - len(item.text))))
            if best[0] <= item.errors:
                out.append((item_id, max(0, best[1] - (item.text[0] != " ")), best[0]))
        return sorted(out)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in groups of bounded size, so that a benchmark of any size can be searched."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield sorted((r.item_id, t) for r in rows if (t := normalized(r.text)))


def _search(items: list[tuple[int, str]], docs: DataFrame) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(shared.value)
        for texts in parts:
            yield pd.Series([[{"item_id": i, "start": s, "distance": d} for i, s, d in finder.find(t)] for t in texts], dtype=object)
    return F.pandas_udf(run, FOUND)(F.col("text").cast("string"))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with column ``leaks``: the benchmark items (item_id, text) each text holds.

    An item is found if some part of the text is within 6 edits per 100 characters after
    case, punctuation and spacing are evened out. Items under 17 characters thus allow no
    edit, and under 40 a letter joined to either end is an edit too. Null and empty texts hold none; so do
    all texts if the benchmark is empty. Items without id or words are ignored; repeated ids
    with different texts are all searched.
    """
    found = [_search(items, docs) for items in _blocks(benchmark) if items]
    none = F.array().cast(FOUND)
    return docs.withColumn("leaks", F.concat(*found) if found else none)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return with_leaks(packed(docs, "text"), benchmark).where(F.size("leaks") == 0).select("row.*")
