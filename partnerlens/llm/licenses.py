"""License scan: verbatim license names, and an exact set-similarity join of text blocks with notice templates.

A text is cut into overlapping blocks of twice the longest template, so every notice lies whole in some block. A
block meets a template when it holds at least ``threshold`` of the template's distinct words (containment). The
join finds every such pair without comparing all of them. Words are ordered by their frequency in the whole corpus,
rarest first, and then

* prefix filter: a block and a template can only meet if they share a word among their first few,
* length filter: a block with too few template words is skipped,
* positional filter: the first shared word's places bound the overlap still possible.

Words outside every template never add to an overlap, so they are dropped before the filters.

A block that meets a template holds a notice if the words also stand close together and agree on the version and on
words such as "lesser" and "noncommercial", which tell similar licenses apart.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import per_text

#: Names of licenses that count wherever their words stand consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Public license notices as their licenses ask for them, and common one-line forms.
TEMPLATES = (
    ("gpl-2.0", "licensed under the GNU General Public License, version 2."),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3."),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License"),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License"),
    ("lgpl-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mit", "Released under the MIT License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nd-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("cc-by-nc-nd-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("bsd-3-clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: Words that tell one license from another: a notice and its template must agree on them, besides single digits.
TELLING = frozenset(b"lesser library affero noncommercial nc noderivatives nd sharealike sa".split())
#: A notice may be longer than its template by this factor.
SLACK = 1.3

#: Templates are broadcast inside the tasks' code; beyond this many words the list no longer is a small side.
MAX_TEMPLATE_WORDS = 200_000

#: Bytes to words: digits, letters (lower-cased) and everything beyond ASCII stay, all else becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _word_frequencies(texts: Column, vocabulary: frozenset[bytes], documents: DataFrame) -> dict[bytes, int]:
    """In how many documents each template word occurs; at most one row per template word leaves the tasks."""
    def setup() -> Callable:
        return lambda batch: [[w.decode() for w in vocabulary.intersection(words_of(t))] for t in batch]

    found = documents.select(F.explode(per_text(setup, "array<string>")(texts)).alias("word"))
    return {r["word"].encode(): r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def _telling(words: Iterable[bytes]) -> set[bytes]:
    return {w for w in words if w in TELLING or len(w) == 1 and w.isdigit()}


class TemplateIndex:
    """Templates as sorted word ranks, with an inverted index over their prefixes."""

    def __init__(self, templates: Sequence[tuple[str, str]], frequency: dict[bytes, int], threshold: float):
        self.labels = [label for label, _ in templates]
        self.words = [words_of(text) for _, text in templates]
        sets = [set(words) for words in self.words]
        order = sorted(set().union(*sets), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        self.ranks = [sorted(self.rank[w] for w in s) for s in sets]
        self.need = [max(1, math.ceil(threshold * len(r) - 1e-9)) for r in self.ranks]
        self.least = min((n for n, r in zip(self.need, self.ranks) if r), default=0)
        self.width = max((len(words_of(text)) for _, text in templates), default=0)
        self.prefix = defaultdict(list)
        for k, (ranks, need) in enumerate(zip(self.ranks, self.need)):
            for place, r in enumerate(ranks[:len(ranks) - need + 1]):
                self.prefix[r].append((k, place))

    def meets(self, block: list[int]) -> list[tuple[int, float]]:
        """Templates that a block meets, with the containment; ``block``: distinct ranks, rarest first."""
        size, decided, out = len(block), set(), []
        if size < self.least:
            return out
        for place, r in enumerate(block[:size - self.least + 1]):
            for k, at in self.prefix.get(r, ()):
                if k in decided:
                    continue
                decided.add(k)
                ranks, need = self.ranks[k], self.need[k]
                if size < need or 1 + min(len(ranks) - at - 1, size - place - 1) < need:
                    continue
                overlap = len(set(ranks).intersection(block))
                if overlap >= need:
                    out.append((k, overlap / len(ranks)))
        return out

    def confirmed(self, k: int, words: list[bytes]) -> bool:
        """Whether a template's words stand close together among these, with its version and telling words."""
        template = set(self.words[k])
        telling, longest = _telling(template), math.ceil(SLACK * len(self.words[k]))
        places = [i for i, w in enumerate(words) if w in template]
        for n, first in enumerate(places):
            seen: set[bytes] = set()
            for last in places[n:]:
                if last - first >= longest:
                    break
                seen.add(words[last])
                if len(seen) >= self.need[k] and _telling(words[first:last + 1]) == telling:
                    return True
        return False

    def notices(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """The blocks that hold a notice: (label, first word, end, containment)."""
        return [(self.labels[k], a, b, share) for k, a, b, share in self._met(words) if self.confirmed(k, words[a:b])]

    def blocks(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Every (label, first word, end, containment) of a text's blocks that meet a template."""
        return [(self.labels[k], a, b, share) for k, a, b, share in self._met(words)]

    def _met(self, words: list[bytes]) -> list[tuple[int, int, int, float]]:
        hits = [(i, r) for i, r in enumerate(map(self.rank.get, words)) if r is not None]
        if len(hits) < self.least or not hits:
            return []
        members = defaultdict(set)
        for i, r in hits:  # blocks start at multiples of the width and are two widths long
            members[i // self.width].add(r)
            if i >= self.width:
                members[i // self.width - 1].add(r)
        return [(k, b * self.width, min(len(words), (b + 2) * self.width), share)
                for b in sorted(members) for k, share in self.meets(sorted(members[b]))]


def _places(words: list[bytes], phrases: list[tuple[str, list[bytes]]]) -> list[tuple[str, int]]:
    out = []
    present = set(words)
    for label, phrase in phrases:
        if not present.issuperset(phrase):
            continue
        at = -1
        while True:
            try:
                at = words.index(phrase[0], at + 1)
            except ValueError:
                break
            if words[at:at + len(phrase)] == phrase:
                out.append((label, at))
    return out


def scan_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: Sequence[tuple[str, str]] = PHRASES, threshold: float = 0.9) -> DataFrame:
    """Per document: ``n_words``, ``places`` of license names and ``blocks`` that meet a notice template.

    Columns: doc_id, n_words, places array<struct<label, word>>, blocks array<struct<label, first, end, containment>>
    (words count from 0, ends are exclusive). Null and empty texts have no words, places or blocks; repeated rows are
    scanned each; other columns are ignored.
    """
    vocabulary = frozenset(w for _, text in templates for w in words_of(text))
    if sum(len(words_of(text)) for _, text in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates hold more than {MAX_TEMPLATE_WORDS} words; scan them in several calls")
    index = TemplateIndex(templates, _word_frequencies(F.col("text"), vocabulary, documents), threshold)
    split = [(label, words_of(phrase)) for label, phrase in phrases]

    def setup() -> Callable:
        def scan(text: str | None) -> dict:
            words = words_of(text)
            return {"n_words": len(words),
                    "places": [{"label": label, "word": i} for label, i in _places(words, split)],
                    "blocks": [{"label": label, "first": a, "end": b, "containment": c}
                               for label, a, b, c in index.notices(words)]}
        return lambda batch: [scan(t) for t in batch]

    scan = per_text(setup, "struct<n_words:bigint,places:array<struct<label:string,word:bigint>>,"
                           "blocks:array<struct<label:string,first:bigint,end:bigint,containment:double>>>")
    return documents.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """One row per scanned document: counts, first and last name, sorted distinct labels and a score.

    The score is 1 where a license is named verbatim, else the best containment of a notice template, else 0.
    """
    labels = F.transform("places", lambda p: p["label"])
    notices = F.transform("blocks", lambda b: b["label"])
    words = F.transform("places", lambda p: p["word"])
    best = F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0))
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, notices)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
        F.size("blocks").cast("long").alias("n_blocks"))
