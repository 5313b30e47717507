"""SentencePiece BPE by prefix tables: encode in time linear in the text, decode with the library.

Merging pairs in order of their scores has a useful property: the encoding of a prefix is a prefix of the encoding, up
to its last token, and two tokens can stand side by side exactly if merging their joined text gives these two again. So
each prefix of a word has one possible last token: a piece that ends there (found by an automaton over all pieces) and
is compatible with the last token of what precedes it. The table of last tokens is filled once from left to right, and
the ids are read off backwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import per_text

SPACE = "▁"
#: Words and token pairs remembered per task.
CACHE = 600_000
_NEVER = float("-inf")


class PieceEncoder:
    """Encoder for a BPE model with byte fallback, equal to the library's own encoding."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        self.ids = {self.pieces[i]: i for i in range(size)
                    if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.score = [sp.get_score(i) for i in range(size)]
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if (any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
                or any(c not in self.ids for p in self.ids for c in p) or not sp.is_byte(self.bytes[0])):
            raise ValueError("the model needs byte fallback, pieces within words and a piece for each of their letters")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}
        self.letters = frozenset(p for p in self.ids if len(p) == 1)
        self.START = size
        self.after: list[dict[int, bool]] = [{} for _ in range(size + 2)]  # by left token: what can follow
        self.n_pairs = 0
        self.edges: tuple[dict, dict] = {}, {}

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge completes ``piece`` when pairs merge by best score, leftmost of equals first.
        None for a single letter, and for a piece that merging never yields."""
        parts, last = list(piece), None
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                joined = self.ids.get(parts[i] + parts[i + 1])
                if joined is not None and (best is None or self.score[joined] > best):
                    best, at = self.score[joined], i
            if at < 0:
                return None
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return last

    def edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """How the outermost letter on one side (0 left, 1 right) grows into ``piece``: each token on the way with the
        score of the merge that takes it up. None for a piece that merging never yields."""
        if piece not in self.edges[side]:
            pair = self.split(piece)
            if pair:
                steps = self.edge(pair[side], side)[:-1] + [(pair[side], self.score[self.ids[piece]]), (piece, _NEVER)]
            else:
                steps = [(piece, _NEVER)] if len(piece) == 1 else None
            self.edges[side][piece] = steps
        return self.edges[side][piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens can follow each other, remembered; ``left`` may be ``START``, where a word begins."""
        if self.n_pairs >= CACHE:
            self.after, self.n_pairs = [{} for _ in self.after], 0
        self.n_pairs += 1
        known = self.after[left][right] = self._apart(self.pieces[left] if left < self.START else None, self.pieces[right])
        return known

    def _apart(self, left: str | None, right: str) -> bool:
        """Both tokens grow towards their common border. They stay apart unless the two that meet there at some moment
        form a piece that scores better than what either would merge with on its own side."""
        begins = self.edge(right, 0)
        if left is None or begins is None:
            return begins is not None
        ends = self.edge(left, 1)
        i = j = 0
        while True:
            (a, a_score), (b, b_score) = ends[i], begins[j]
            across = self.ids.get(a + b)
            if across is not None and self.score[across] > a_score and self.score[across] >= b_score:
                return False
            if a_score == b_score == _NEVER:
                return True
            if a_score >= b_score:
                i += 1
            else:
                j += 1

    def learn(self, words: Iterable[str]) -> None:
        """Encode words, given without the space before them, and remember their ids.

        ``last`` and ``size`` hold, for each prefix of a word, its last token and that token's length. They depend on
        the prefix alone, so in sorted order a word starts from what it shares with the one before.
        """
        start, unknown, alone = self.START, self.START + 1, self.letters
        before, last, size = "", [start], [0]
        for key in sorted(words):
            word = SPACE + key
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            last[shared + 1:] = [-1] * (len(word) - shared)
            size[shared + 1:] = [1] * (len(word) - shared)
            if not alone.issuperset(word):
                for i in range(shared, len(word)):
                    if word[i] not in alone:
                        last[i + 1] = unknown
            after = self.after
            for end, (piece, length) in self.automaton.iter(word):
                end += 1
                if end > shared and last[end] < 0:
                    left = last[end - length]
                    if left < 0:  # no longer piece ends there, so it is the letter's own
                        left = last[end - length] = self.ids[word[end - length - 1]]
                    fits = after[left].get(piece)
                    if fits is None:
                        fits = self.compatible(left, piece)
                        after = self.after
                    if fits:
                        last[end], size[end] = piece, length
            out, end = [], len(word)
            while end:
                if last[end] == unknown:  # a character without a piece becomes the tokens of its UTF-8 bytes
                    out += [self.bytes[b] for b in reversed(word[end - 1].encode("utf-8", "replace"))]
                else:
                    out.append(last[end] if last[end] >= 0 else self.ids[word[end - 1]])
                end -= size[end]
            self.words[key] = tuple(out[::-1])
            before = word

    def encode_all(self, texts: Iterable[str | None]) -> list[list[int]]:
        """Token ids of each text, without begin or end marks; empty and null texts have none."""
        split = [split_words(t) for t in texts]
        if len(self.words) >= CACHE:
            self.words.clear()
        self.learn(set(chain.from_iterable(split)).difference(self.words))
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]


#: No piece holds a space after another character, so words are encoded one by one, each with the spaces before it.
_WORDS = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]+|{SPACE}*)")


def split_words(text: str | None) -> list[str]:
    """Words of a text, each without the one space that stands before every word; further spaces stay, as marks."""
    if not text:
        return []
    words = text.split(" ")
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if "" in words or SPACE in text else words


def read_model(spark: SparkSession, path: str) -> bytes:
    """A tokenizer model (well under a megabyte) read on the driver, to travel with the tasks."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(texts: Column, model: bytes) -> Column:
    """Struct of ``ids``, the whole encoding of each text, and ``decoded``, the text that the ids give back."""
    def setup() -> Callable:
        encoder = PieceEncoder(model)

        def run(batch: list) -> list[dict]:
            ids = encoder.encode_all(batch)
            return [{"ids": i, "decoded": d} for i, d in zip(ids, encoder.library.decode(ids, num_threads=1))]
        return run
    return per_text(setup, "struct<ids:array<int>,decoded:string>")(texts)


def token_digests(tokens: Column) -> dict[str, Column]:
    """Count of the ids in ``tokens``, and SHA-256 of the ids as text and of the decoded text."""
    return {"n_tokens": F.size(tokens["ids"]).cast("long"),
            "ids_sha256": F.sha2(F.array_join(tokens["ids"].cast("array<string>"), ","), 256),
            "decoded_sha256": F.sha2(tokens["decoded"], 256)}
