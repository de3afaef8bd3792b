"""Ranked search, fingerprints and importance resampling against plain computations on small made-up rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from farpoint.llm import importance, ranked_search, simhash

SCHEMA = "doc_id long, text string, score string, `rank` int, fingerprint string, item_id int, bucket int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def _texts() -> list:
    """Made-up texts: copies, near copies, blanks, a long text and symbols."""
    rng = random.Random(5)
    words = [a + b for a in ("ba", "Co", "dé", "fi", "x7", "ha") for b in ("la", "mo", "ni", "ru", "sé", "to", "va")]
    text = lambda n: " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=n))
    base = text(150)
    near = [" ".join(w if rng.random() > 0.02 else "zz" for w in base.split()) for _ in range(30)]
    odd = ["", None, " \n\t ", "!!! ???", "one", "One  two", "a-b\x00c", "\x0b é É ß\x1fx", text(20_000), "x " * 300]
    return [base, base, base.upper(), *near, *odd, *(text(rng.randrange(1, 120)) for _ in range(150))]


TEXTS = _texts()
ROWS = [(i * 3 % 1000, t, "s", i, "f", i, 1) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ranking(docs, item, count):
    """Each document's score for ``item`` by the plain formula, the best ``count`` of them."""
    held = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    documents, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    scores = []
    for doc_id, c in held:
        m = 100 - 90 + 90 * c.total() * documents // max(total, 1)
        score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(item)) if c[t])
        scores += [(-score, doc_id)] if score else []
    return [(k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:count])]


def test_ranked_search_matches_scoring_every_document(spark, docs, empty):
    items = [(1, TEXTS[0], "x"), (2, "bala unknown", "x"), (3, "", "x"), (4, None, "x"), (5, "unknown", "x"), (6, TEXTS[60] + " Bala", "x"), (7, "bala", "x"), (7, "x7va", "x")]
    rows = spark.createDataFrame(items, "item_id int, text string, doc_id string")
    texts = {1: TEXTS[0], 2: "bala", 6: TEXTS[60] + " bala", 7: "bala x7va"}
    for count in (10, 3):
        found = collections.defaultdict(list)
        for r in ranked_search.best_documents(docs, rows, count).collect():
            found[r.item_id].append((r["rank"], r.doc_id, r.score))
        assert {k: sorted(v) for k, v in found.items()} == {k: ranking([r[:2] for r in ROWS], t, count) for k, t in texts.items()}
    assert ranked_search.best_documents(empty, rows).count() == ranked_search.best_documents(docs, rows.where("false")).count() == 0


def test_search_by_bounds_stops_early_and_keeps_ties(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(1)
    for trial in range(60):
        size, lists = 400, int(rng.integers(1, 6))
        table = np.where(rng.random((lists, size)) < 0.4, rng.integers(1, 4 + trial, (lists, size)), 0)
        docs = [np.flatnonzero(row)[np.argsort(-row[row > 0], kind="stable")] for row in table]
        ends = np.cumsum([len(d) for d in docs])
        spans = list(zip((ends - [len(d) for d in docs]).tolist(), ends.tolist()))
        gains = np.concatenate([row[d] for row, d in zip(table, docs)])
        found, sums = ranked_search.best_by_bounds(np.concatenate(docs), gains, spans, size, 7, 1)
        total = table.sum(axis=0)
        least = np.sort(total)[-7]
        assert dict(zip(found.tolist(), sums.tolist())) == {int(d): int(total[d]) for d in np.flatnonzero(total >= least)}


def plain_fingerprint(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxh64_intdigest(" ".join(w[i : i + words]).encode(), 42) for i in range(max(1, len(w) - words + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_linked(ids, prints, radius=2):
    """The least id reachable by links between all pairs of fingerprints."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if group[i] != group[j] and (a ^ prints[j]).bit_count() <= radius:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((ids[i] for i, h in enumerate(group) if h == g and ids[i] is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_fingerprint_groups_match_all_pairs(spark, docs, empty):
    rows = [*ROWS, ROWS[0], (3, "another text under a repeated id", *ROWS[0][2:]), (None, TEXTS[0], *ROWS[0][2:])]
    for words in (3, 5):
        prints = [plain_fingerprint(r[1], words) for r in rows]
        expected = sorted((str(r[0]), f"{p:016x}", str(c)) for r, p, c in zip(rows, prints, least_linked([r[0] for r in rows], prints)))
        got = simhash.similar_fingerprints(spark.createDataFrame(rows, SCHEMA), words).collect()
        assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == expected
    assert simhash.similar_fingerprints(empty).count() == 0


def test_close_rows_match_all_distances():
    rng = np.random.default_rng(2)
    for radius in (1, 2, 3):
        sizes = [2, 300, 3, 70, 64]
        values = np.concatenate([rng.integers(0, 1 << 16, s) & rng.integers(0, 1 << 16, s) & rng.integers(0, 1 << 16, s) for s in sizes]).astype(np.uint32)
        a, b = simhash.close_rows(values, np.repeat(np.cumsum(sizes), sizes), 16, radius)
        block = np.repeat(np.arange(len(sizes)), sizes)
        expected = {(i, j) for j in range(len(values)) for i in range(j) if block[i] == block[j] and int(values[i] ^ values[j]).bit_count() <= radius}
        assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


def test_links_of_many_close_fingerprints(spark, monkeypatch):
    """Blocks that lie across the ends of Arrow batches and of the tables compared at once."""
    monkeypatch.setattr(simhash, "ROWS", 500)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(150)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() >= 1 for r in links)
    at = {p: i for i, p in enumerate(signed)}
    a, b = (np.array([at[r[k]] for r in links]) for k in (0, 1))
    assert simhash.least_reachable(a, b, len(prints)).tolist() == least_linked(range(len(prints)), prints)


def draw(docs, target, percent, least, buckets, seed):
    """Importance resampling by its formula."""
    count = lambda texts: collections.Counter(zlib.crc32(t.encode()) % buckets for text in texts for t in terms(text))
    s, t = count(text for _, text in docs), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        found = count([text])
        n = found.total()
        weight = sum(gain(b) * c for b, c in found.items()) // max(n, 1)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    taking = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r: k + 1 for k, r in enumerate(taking[: len(taking) * percent // 100])}
    return sorted((*r, rank.get(r, 0)) for r in rows)


def test_resampling_matches_its_formula(spark, docs, empty):
    target = spark.createDataFrame([(t, "x") for t in TEXTS[100:103] + [None, ""]], "text string, doc_id string")
    for percent, least, buckets in ((10, 20, 10_000), (40, 1, 100)):
        got = importance.resampled(docs, target, percent, least, buckets).collect()
        expected = draw([r[:2] for r in ROWS], TEXTS[100:103], percent, least, buckets, 2024)
        assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in got) == expected
    assert importance.resampled(empty, target).count() == 0
    nameless = spark.createDataFrame([(None, TEXTS[0])], "doc_id long, text string")
    row = importance.resampled(docs.select("doc_id", "text").union(nameless), target).where("doc_id is null").first()
    assert row.n_features == 150 and row.score is None and row["rank"] is None
    assert importance.resampled(docs, target.where("false")).count() == len(ROWS)


def test_summed_gains_are_exact():
    rng = np.random.default_rng(3)
    gains = rng.integers(-20_000, 20_000, 1000)
    rows, buckets = np.sort(rng.integers(0, 9, 50_000)), (rng.integers(0, 1000, 50_000) * rng.random(50_000)).astype(int)
    expected = np.bincount(rows, gains[buckets], 10).astype(np.int64)
    assert importance.summed_gains(rows, buckets, 10, gains).tolist() == expected.tolist()
