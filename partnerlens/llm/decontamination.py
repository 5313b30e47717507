"""Benchmark decontamination by approximate substring search.

A test item may differ from its copy in a document by an error budget of k edits. Cut into k + 1 pieces, at least one
piece survives unchanged, so an automaton over all pieces finds every candidate place in one pass over a text. Each
candidate is then checked with Myers' bit-parallel edit distance, which handles a whole item per text character.
Short items allow no edits and must stand as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import per_text

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Items shorter than this are found as exact copies at word boundaries only: with edits they turn up by chance.
MIN_CHARS = 25
#: Characters that go on with a word. Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_IN_WORD = re.compile("[^\\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
#: Items travel with the tasks' code; larger benchmarks are searched in blocks of about this many characters.
BLOCK_CHARS = 20_000_000

FOUND = "array<struct<item_id:bigint,distance:int,similarity:double,first:int,end:int>>"


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def best_match(item: str, masks: dict[str, int], window: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``window`` and where that part ends; None beyond the budget.

    ``masks`` holds, per character, the bits of its places in the item. The vertical differences of one column of
    the distance table are kept as two big integers and updated with a handful of word operations.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, score = full, 0, len(item)
    best = None
    for end, char in enumerate(window, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += (rise & top != 0) - (fall & top != 0)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        if score <= budget and (best is None or score < best[0]):
            best = score, end
    return best


def runs(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of sorted places no further than ``gap`` apart."""
    first = last = places[0]
    for place in places[1:]:
        if place - last > gap:
            yield first, last
            first = place
        last = place
    yield first, last


class ItemIndex:
    """Normalised test items and the automaton over their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            text = normalise(text)
            if not text:
                continue
            budget = int(len(text) * error_rate) if len(text) >= MIN_CHARS else 0
            masks: dict[str, int] = defaultdict(int)
            for i, c in enumerate(text):
                masks[c] |= 1 << i
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((len(self.items), b))
            self.items.append((item_id, text, dict(masks), budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def search(self, text: str | None) -> list[dict]:
        """Every item found in a text, each at its best place (the first of equally good ones)."""
        text = normalise(text)
        if self.empty or not text:
            return []
        starts = defaultdict(set)
        for last, places in self.automaton.iter(text):
            for k, piece_end in places:
                starts[k].add(last + 1 - piece_end)
        found = []
        for k, places in starts.items():
            item_id, item, masks, budget = self.items[k]
            if len(item) < MIN_CHARS:
                whole = [s for s in places if not _IN_WORD.match(text[s - 1:s]) and not _IN_WORD.match(text, s + len(item))]
                if whole:
                    found.append((item_id, 0, len(item), min(whole), min(whole) + len(item)))
                continue
            exact = text.find(item) if any(text.startswith(item, s) for s in places if s >= 0) else -1
            if exact >= 0:
                found.append((item_id, 0, len(item), exact, exact + len(item)))
                continue
            best = None
            for low, high in runs(sorted(places), 2 * budget):
                low = max(0, low - budget)
                match = best_match(item, masks, text[low:max(0, high + len(item) + budget)], budget)
                if match and (best is None or match[0] < best[0]):
                    best = match[0], low + match[1]
            if best:
                found.append((item_id, best[0], len(item), max(0, best[1] - len(item)), best[1]))
        found.sort(key=lambda f: (f[0] is None, f[0] or 0, f[1]))
        return [{"item_id": i, "distance": d, "similarity": 1 - d / n, "first": a, "end": b} for i, d, n, a, b in found]


def item_search(items: list[tuple[int, str]], error_rate: float) -> Callable[[Column], Column]:
    """A column function: the items of one block that a text holds."""
    def setup() -> Callable:
        index = ItemIndex(items, error_rate)
        return lambda batch: [index.search(t) for t in batch]
    return per_text(setup, FOUND)


def items_found(texts: Column, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                block_chars: int = BLOCK_CHARS) -> Column:
    """The benchmark items in each text, with distance, similarity and place.

    Places count characters of the normalised text; where edits changed the length, ``first`` is off by as many. Null
    and empty texts hold nothing. Null and blank items are not searched, repeated ones once. Items under 25 characters
    count only as exact copies at word boundaries, so an item of one common word is found wherever the word is used. A
    benchmark of more than ``block_chars`` characters is searched block by block.
    """
    items = benchmark.where(F.length("text") > 0).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        found.append(item_search(sorted(((r["item_id"], r["text"]) for r in rows), key=str), error_rate)(texts))
    return F.concat(*found) if blocks > 1 else found[0]


def contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none, repeated ones a row each."""
    rows = documents.select("doc_id", items_found(F.col("text"), benchmark, error_rate).alias("found"))
    return rows.select("doc_id", F.inline("found"))
