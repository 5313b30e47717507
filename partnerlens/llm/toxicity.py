"""Toxicity: a learned lexicon matched with spelling errors, judged by the words around each match.

Lexicon terms form a trie. A Levenshtein automaton for one edit runs over it: a state is the set of (trie node, edits
used) that the letters read so far can reach. States are built when first needed and kept, so reading a word costs one
lookup per letter and most words end after a few. A match counts less where it looks quoted or reported. The score
grows with the strongest passage and with the matches in the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import labelled_sample, per_text
from partnerlens.session import cut_lineage

#: Most labelled toxic and clean rows to learn from; clean ones are the more varied class.
SAMPLE_ROWS = {1: 1500, 0: 9000}
MAX_TERMS = 20_000
#: Terms shorter than this must match exactly: one edit away from a short word lie too many others.
FUZZY_LENGTH = 4
#: Words on either side of a match that form its passage.
CONTEXT = 12
#: Weight left to a match within quotation marks or after a word of reporting.
QUOTED = 0.3
REPORTING = frozenset("said says wrote called quoted quote alleged reportedly sagte schrieb nannte dit écrit appelé dijo "
                      "escribió llamó".split())
_MARKS = "\"“”„«»‘’"
#: Letters, where single digits or signs within a word stand for letters.
_WORD = re.compile(r"[^\W\d_]+(?:[\d*@$!#][^\W\d_]+)*")
#: An apostrophe within a word is no quotation mark.
_APOSTROPHE = re.compile(r"(?<=\w)[’‘](?=\w)")
#: Automaton states kept per task; beyond that they are built anew, with the same results.
_MAX_STATES = 200_000


class FuzzyLexicon:
    """Lexicon trie and the states of its one-edit automaton."""

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.fuzzy: list[bool] = [False]  # whether a term of sufficient length lies at or below the node
        self.weights, self.ordinary = terms, ordinary
        for term in terms:
            node, path = 0, [0]
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][char]
                path.append(node)
            self.term[node] = term
            if len(term) >= FUZZY_LENGTH:
                for n in path:
                    self.fuzzy[n] = True
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.members: list[frozenset] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number of a state; -1 if nothing is reached. A term letter left out costs an edit and no input."""
        full = set(reached)
        full.update((child, 1) for node, edits in reached if not edits
                    for child in self.children[node].values() if self.fuzzy[child])
        key = frozenset((n, e) for n, e in full if not e or (n, 0) not in full)
        if not key:
            return -1
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            ends = [(e, self.term[n]) for n, e in key
                    if self.term[n] is not None and (not e or len(self.term[n]) >= FUZZY_LENGTH)]
            self.accepts.append(min(ends)[::-1] if ends else None)
        return self.states[key]

    def _move(self, state: int, char: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if char in self.children[node]:
                reached.add((self.children[node][char], edits))
            if not edits and self.fuzzy[node]:
                reached.add((node, 1))  # a letter too many
                reached.update((child, 1) for child in self.children[node].values() if self.fuzzy[child])
        self.moves[state][char] = target = self._state(reached)
        return target

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term within one edit, and the number of edits; the first in order of equally close ones.

        ``ordinary`` words, which clean texts use too, are no misspellings.
        """
        if len(self.members) > _MAX_STATES:
            self._reset()
        state, moves = self.start, self.moves
        for char in word:
            target = moves[state].get(char)
            state = self._move(state, char) if target is None else target
            if state < 0:
                return None
        found = self.accepts[state]
        return None if found and found[1] and word in self.ordinary else found


def evidence(text: str | None, lexicon: FuzzyLexicon) -> tuple[float, float]:
    """Evidence of the strongest passage, and of the whole text."""
    text = _APOSTROPHE.sub("'", (text or "").lower())
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b] for a, b in spans]
    matched = {w: m for w in set(words) if (m := lexicon.match(w))}
    if not matched:
        return 0.0, 0.0
    hits = []
    for i, word in enumerate(words):
        if word in matched:
            term, edits = matched[word]
            weight = lexicon.weights[term] * (0.5 if edits else 1.0)
            a, b = spans[i]
            before = text[spans[max(0, i - 3)][0]:a]
            marked = (any(c in _MARKS for c in before) and any(c in _MARKS for c in text[b:b + 25]))
            if marked or not REPORTING.isdisjoint(words[max(0, i - 3):i]):
                weight *= QUOTED
            hits.append((i, weight))
    strongest, total, first = 0.0, 0.0, 0
    for i, weight in hits:  # one window slides over the matches
        total += weight
        while i - hits[first][0] > 2 * CONTEXT:
            total -= hits[first][1]
            first += 1
        strongest = max(strongest, total)
    return strongest, sum(w for _, w in hits)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their log-odds, words that only look like terms, and the weights that turn evidence into a score."""

    terms: dict[str, float]
    ordinary: frozenset[str]
    weights: tuple[float, ...]

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms, self.ordinary)


def learn_lexicon(sample: DataFrame, least: int = 4, share: float = 0.01, ratio: float = 40.0,
                  max_terms: int = MAX_TERMS) -> tuple[dict[str, float], frozenset[str]]:
    """Terms that mark toxic texts, with their log-odds, and ordinary words one edit away, from texts labelled ``y``.

    A word counts once per pair of neighbouring words, not per text, so copies of one toxic text cannot turn all of
    its words into terms. A term needs ``least`` such places, and as many as ``share`` of the toxic texts.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    each = sample.select("y", words.alias("w")).select("y", F.explode(F.transform(
        "w", lambda x, i: F.struct(x.alias("word"), F.xxhash64(
            F.when(i > 0, F.get("w", i - 1)), F.get("w", i + 1)).alias("near")))).alias("t"))
    seen = cut_lineage(each.groupBy("t.word", "t.near").agg(F.max("y").alias("y"))
                       .groupBy("word").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")), "toxicity")
    size = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    if not size.get(1):
        return {}, frozenset()
    odds = (F.col("toxic") + 0.5) * (max(1, size.get(0, 0)) / size[1]) / (F.col("clean") + 0.5)
    rows = (seen.where((F.col("toxic") >= max(least, share * size[1])) & (odds >= ratio) & (F.length("word") >= 3))
            .select("word", odds.alias("odds"), "toxic").orderBy(F.desc("toxic"), "word").limit(max_terms).collect())
    terms = {r["word"]: log(r["odds"]) for r in rows}

    def setup() -> Callable:
        lexicon = FuzzyLexicon(terms)
        return lambda batch: [bool((m := lexicon.match(w)) and m[1]) for w in batch]

    close = seen.where((F.col("clean") > 0) & (F.col("clean") >= F.col("toxic"))).where(per_text(setup, "boolean")(F.col("word")))
    return terms, frozenset(r["word"] for r in close.select("word").collect())


def _inputs(strongest: float, total: float) -> list[float]:
    return [1.0, log1p(strongest), log1p(total)]


def train_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
                   sample_rows: dict[int, int] | None = None) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents, none from the held-out fold.

    Without toxic examples there are no terms, and every text scores near 0.
    """
    sample = cut_lineage(labelled_sample(documents, labels, "toxic", folds, fold, sample_rows or SAMPLE_ROWS), "toxicity")
    terms, ordinary = learn_lexicon(sample)
    if not terms:
        return ToxicityModel({}, ordinary, (-6.0, 0.0, 0.0))

    def setup() -> Callable:
        lexicon = FuzzyLexicon(terms, ordinary)
        return lambda batch: [list(evidence(t, lexicon)) for t in batch]

    rows = (sample.select("y", per_text(setup, "array<double>")(F.col("text")).alias("e"))
            .groupBy("y", F.round(F.col("e")[0], 1).alias("a"), F.round(F.col("e")[1], 1).alias("b")).count().collect())
    x = np.array([_inputs(r["a"], r["b"]) for r in rows])
    y = np.array([r["y"] for r in rows], float)
    n = np.array([r["count"] for r in rows], float)
    n *= np.where(y == 1, 1 / n[y == 1].sum(), 1 / max(1.0, n[y == 0].sum()))
    w = np.array([-4.0, 1.0, 1.0])
    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 0.5 * (x.T @ (n * (p - y)) + 0.001 * w)
        w[1:] = np.maximum(w[1:], 0.0)  # more evidence never lowers the score
    return ToxicityModel(terms, ordinary, tuple(w.tolist()))


def toxicity_score(texts: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts hold no evidence and score lowest."""
    def setup() -> Callable:
        lexicon = model.lexicon()

        def score(text: str | None) -> float:
            margin = sum(w * v for w, v in zip(model.weights, _inputs(*evidence(text, lexicon))))
            return 1 / (1 + exp(-max(-30.0, min(30.0, margin))))
        return lambda batch: [score(t) for t in batch]
    return per_text(setup, "double")(texts)
