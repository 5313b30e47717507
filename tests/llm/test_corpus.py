"""Deduplication, fingerprints, quality, archives, encoding and the corpus pipeline on made-up rows."""

from __future__ import annotations

import hashlib
import io
import os
import random

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from partnerlens.llm import components, pieces, quality, simhash, spotsigs, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_dedup(rows):
    """Kept text per (id, text), by going through all windows in order."""
    order = sorted({(i is not None, i or 0, t) for i, t in rows if t is not None}, key=lambda r: (r[0], r[1], hash_of(r[2])))
    first, out = {}, {}
    for known, i, text in order:
        lines, gone = text.split("\n"), set()
        for at, width in [(at, width) for at in range(len(lines)) for width in (1, 2, 3) if at + width <= len(lines)]:
            window = tuple(lines[at:at + width])
            if not "".join(window).strip(" ") or width < 3 and len(" ".join(window).split()) <= 50:
                continue
            if window in first:
                where = first[window]
                start = max(at, where[1] + width) if where[0] == (known, i, text) else at
                gone.update(range(start, at + width))
            else:
                first[window] = ((known, i, text), at)
        out[i if known else None, text] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def hash_of(text):
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (8, 9), (9, 8), (None, 5)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 60)]}, 8: 8, 9: 8}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: 32 for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints():
    for text in ["", None, "One", "two Words", "É x\tY z\x0bw a b", "a b c " * 50]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_simhash(text)


def test_linked_fingerprints_connect_what_pairs_connect(spark):
    rng = random.Random(9)
    values = set()
    for _ in range(40):
        value = rng.choice([0, (1 << 64) - 1, rng.getrandbits(64)])
        for _ in range(12):  # walks of one to four bits
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert all(got.get(v, v) == root(v) for v in values)


def test_a_list_and_its_half_followed_by_prose_are_alike():
    rng = random.Random(7)
    for _ in range(100):
        listed = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        prose = [rng.choice(["the", "of", "and"]) if rng.random() < .3 else f"v{rng.randrange(10**6)}" for _ in range(200)]
        own, edited, other = (spotsigs.signatures(" ".join(w)) for w in (listed, listed[:200] + prose, prose))
        assert 0.15 < spotsigs.likeness(own, edited) < 0.5 and spotsigs.likeness(own, other) < 0.05
    assert all(spotsigs.signatures(t) for t in ("one", "the", "a b", "the of the")) and not spotsigs.signatures(" \n")


def test_pruned_likeness_equals_jaccard():
    rng = random.Random(8)
    for _ in range(2000):
        a, b = (sorted(set(rng.choices("abcdefghij", k=rng.randint(0, 12)))) for _ in range(2))
        plain = len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1.0
        for least in (0.0, 0.3, 0.8):
            assert spotsigs.likeness(a, b, least) == pytest.approx(plain if plain >= least else 0.0)


def test_pairwise_term_equals_the_double_sum():
    import numpy as np
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    x = rng.normal(size=9)
    pairs = sum(x[i] * x[j] * (model.vectors[i] @ model.vectors[j]) for i in range(9) for j in range(i + 1, 9))
    assert model.margin(x[None])[0] == pytest.approx(0.3 + x @ model.weights + pairs)


def test_archives_round_trip(spark):
    html = "<p>é" + "x" * 100_000
    rows = [(1, "http://a/1", html), (2, "http://a/2\r\nBad: header", html), (3, None, None), (4, "http://a/4", ""),
            (None, "http://a/n", "alone"), (9, "http://a/9", html), (9, "http://a/9", html), (5, "u", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id bigint, url string, html string, sha string")
    got = warc.read_archives(warc.write_archives(pages)).collect()
    assert len(got) == len(rows) and not any(r["error"] for r in got)
    kinds = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got)
    size = len(html.encode())
    assert kinds == [("", "response", None, 5), ("1", "revisit", "9", size), ("2", "revisit", "9", size), ("3", "revisit", "4", 0),
                     ("4", "response", None, 0), ("5", "response", None, 4), ("9", "response", None, size), ("9", "response", None, size)]
    assert {bytes(r["payload"]).decode() for r in got if r["record_id"] == "9"} == {html}
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_archives_are_reported(tmp_path):
    rng = random.Random(0)
    records = [warc.render(str(i), "http://a", bytes(rng.choices(b"abcdef <p>", k=900)), None, "2024-01-01T00:00:00Z") for i in range(3000)]
    (path, n), = warc.pack(iter(records), str(tmp_path / "w"))
    data = open(path, "rb").read()
    assert n == 3000 and int.from_bytes(data[:4], "little") == warc.DICTIONARY_MAGIC
    assert list(warc.unpack(io.BytesIO(data))) == records
    with pytest.raises(ValueError):
        list(warc.unpack(io.BytesIO(data[:-3])))
    with pytest.raises(ValueError):
        warc.parse(records[0].replace(b"Content-Length: ", b"Content-Length: 1", 1))
    with pytest.raises(ValueError):
        warc.parse(records[0].replace(b"WARC-Type", b"WARC-Kind"))


def test_records_of_other_writers_are_read():
    def record(kind, content, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2024-01-01T00:00:00Z",
                f"Content-Type: {content}", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    info = warc.parse(record("warcinfo", "application/warc-fields", b"software: x"))
    assert (info["record_id"], info["record_type"], info["payload_bytes"]) == ("<urn:uuid:1>", "warcinfo", 11)
    request = warc.parse(record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"))
    assert request["payload"] == b"" and request["refers_to"] is None
    answer = warc.parse(record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\nhello", "WARC-Payload-Digest: md5:x"))
    assert (answer["payload"], answer["payload_bytes"]) == (b"hello", 5)
    with pytest.raises(ValueError, match="payload"):
        warc.parse(record("response", "application/http", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nhello"))
