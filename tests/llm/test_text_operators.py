"""Each text operator against a plain computation on small invented rows, odd ones included."""

import collections
import hashlib
import random
import re
import textwrap
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farpoint.llm import decontamination, html_text, jaccard_join, language_crf, license_scan, packing, quality_model, quality_rules, token_files, toxicity
from farpoint.llm.common import tokenizer_file
from farpoint.llm.encoding import WordEncoder

SCHEMA = "doc_id long, text string, lang string, `set` string, token int, start int"


def _documents() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, blanks, a long text, repeated and missing ids."""
    rng = random.Random(3)
    words = [a + b for a in ("ba", "Co", "dé", "fi", "gu", "ha") for b in ("la", "mo", "ni", "ru", "sé", "to", "va")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(30)
    texts = [base, base, base.upper(), base.replace(base.split()[60], "zz", 1), base + " " + text(8), base[:300], passage + "\n" + text(50)]
    texts += [text(40) + "\t" + passage + ". " + text(9), passage, "a b", "A  b", "one", "", " \n\t ", None, "!!! ???", text(9000), "x " * 300, "l\nl\n\nl\n#|$ é\x0b%"]
    texts += [text(rng.randrange(3, 200)) for _ in range(40)]
    rows = [(i * 3, t, "en" if i % 4 else None, "s", i, 1) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[7], (3, "another text under a repeated id", "en", "s", 1, 1), (None, base, None, None, None, None)]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs):
    for words, percent in ((4, 85), (5, 80), (2, 60)):
        sets = []
        for doc_id, text, *_ in ROWS:
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append((doc_id, {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()))
        group = list(range(len(sets)))
        for i, (a, x) in enumerate(sets):
            for j, (b, y) in enumerate(sets[:i]):
                if a is not None and b is not None and x and 100 * len(x & y) >= percent * len(x | y):
                    group = [group[j] if g == group[i] else g for g in group]
        least = {g: min((sets[i][0] for i, h in enumerate(group) if h == g and sets[i][0] is not None), default=None) for g in group}
        expected = sorted((str(d), len(s), str(least[g])) for (d, s), g in zip(sets, group))
        got = jaccard_join.near_duplicates(docs, words, percent).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected


def test_benchmark_hits_match_plain_search(spark, docs):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, ROWS[8][1]), (2, "one"), (10, ROWS[8][1].upper()), (3, None), (4, "?!"), (5, "É a b c d"), (6, ROWS[20][1])]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    expected = []
    for doc_id, text, *_ in ROWS:
        w, hit, names = split(text), set(), set()
        for window, found in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((str(doc_id), len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w)))
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(expected)


def test_few_texts_are_left_to_join(spark):
    texts = spark.range(20_000).select("id", F.xxhash64("id").alias("text_hash"))
    chosen = texts.where("id % 1000 = 0")
    left = {r.id for r in decontamination.perhaps_among(texts, chosen.unionByName(chosen)).collect()}
    assert left >= set(range(0, 20_000, 1000)) and len(left) < 30


def test_text_statistics_match_plain_counts(docs):
    expected = []
    for doc_id, text, *_ in ROWS:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        times = collections.Counter(windows)
        repeated = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((str(doc_id), len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)))
    got = quality_rules.text_statistics(docs.select("doc_id", "text")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)


def test_cutoffs_need_proof(spark):
    """With too few good documents nothing is certified; with many, the least harmless cutoff is."""
    columns = "stratum string, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long"
    few = spark.createDataFrame([("en", 100, 0, 0, 0)] * 50, columns)
    assert quality_rules.certified_cutoffs(few, 0.02, 0.05).count() == 0
    many = spark.range(3000).selectExpr("'en' stratum", "100L n_words", "if(id % 20 = 0, 12L, 0L) n_symbols", "0L n_dup_lines", "0L n_repeat_words")
    assert quality_rules.certified_cutoffs(many, 0.02, 0.05).collect()[0].asDict() == {"stratum": "en", "max_symbols": 0.15, "max_lines": 0.01, "max_repeats": 0.01}


def test_small_languages_get_cutoffs(spark):
    """In each of four languages 250 good documents suffice to reject made-up texts full of symbols."""
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, words + " #|$" * 20 * (i >= 1000), "abcd"[i % 4], int(i < 1000)) for i in range(1040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge_documents(docs, docs.where("doc_id < 1000")).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(1000))


def _ids(text: str | None, end: int) -> list[int]:
    return [*Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids, end]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_word_encoder_equals_whole_texts():
    texts = ["It's 12½ o'clock, I'LL go!! ...", "<|endoftext|> <|ENDofText|>", "ΑΣ ΑΣ. İI é", "漢字 🙂🙂\x85x", "", None]
    ids, bounds = WordEncoder(tokenizer_file())(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [_ids(t, 0)[:-1] for t in texts]


def test_encoding_takes_little_memory_for_many_texts():
    encode = WordEncoder(tokenizer_file())
    texts = pa.array([" ".join(f"word{i * j % 997}" for j in range(1000)) for i in range(1000)])
    tracemalloc.start()
    try:
        encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_token_pages_round_trip(docs):
    start, expected = 0, []
    for doc_id, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = _ids(text, 1)
        expected.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    got = token_files.read_token_pages(token_files.write_token_pages(docs, tokenizer_file(), 1)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_blocks_unpack_one_by_one():
    import numpy as np

    ids = np.random.default_rng(1).integers(0, 300, 1000).astype(np.uint16)
    ids[::97] = 49_000
    page = token_files.pack(ids)
    assert (token_files.unpack(page) == ids).all() and len(page["exceptions"])
    assert (token_files.unpack(page, 1, 3) == ids[256:768]).all()
    assert len(token_files.unpack(token_files.pack(ids[:0]))) == 0


def test_packing_is_complete_and_gapless(docs):
    got = packing.pack_sequences(docs, tokenizer_file(), 0, capacity=256).collect()
    expected = [(doc_id, k // 256, k, len(ids[k : k + 256]), _crc(ids[k : k + 256])) for doc_id, text, *_ in ROWS for ids in [_ids(text, 0)] for k in range(0, len(ids), 256)]
    assert sorted(map(str, (tuple(r[:5]) for r in got))) == sorted(map(str, expected))
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in got) // 256) + 2


def test_plans_hold_every_piece_and_match_best_packings():
    rng = random.Random(5)

    def fewest(left: tuple, rooms: tuple, best: int) -> int:
        if len(rooms) >= best or not left:
            return min(best, len(rooms))
        for k, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:k]:
                best = min(best, fewest(left[1:], (*rooms[:k], room - left[0], *rooms[k + 1 :]), best))
        return min(best, fewest(left[1:], (*rooms, 20 - left[0]), best))

    for _ in range(60):
        lengths = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        counts = dict(collections.Counter(lengths))
        fixed = packing.reduce_dominated(left := dict(counts), 20)
        rest = tuple(sorted((x for x, n in left.items() for _ in range(n)), reverse=True))
        assert sum(p.copies for p in fixed) + fewest(rest, (), 99) == fewest(tuple(lengths), (), 99)
        held = collections.Counter()
        for p in packing.plan(counts, 20):
            assert sum(p.lengths) + p.room == 20 and p.room >= 0
            for x in p.lengths:
                held[x] += p.copies
        assert held == counts


def test_page_text():
    tree = html_text.train(html_text.EXAMPLES)
    page = """<head><title>T</title></head><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on all of our pages</div>
        <article><h1>A &amp; B</h1><p>One <a href='x>y'>two</a>\n three<br>four.<p>Last &lt;p&gt; words<script>"</p>"</script></article>
        <section id=comments><p>What a nice article this is, thanks to all of you</p></section><footer>&copy; x</footer><p"""
    assert html_text.main_text(page, tree) == "A & B\nOne two three four.\nLast <p> words"
    assert html_text.main_text(None, tree) == html_text.main_text("", tree) == ""


def test_wrapped_pages_and_open_heads():
    """Made-up pages: a wrapper's name or a missing end of the head does not cost the article."""
    tree = html_text.train(html_text.EXAMPLES)
    text = "\n".join(" ".join(f"{p}{i}" for i in range(60)) for p in "abc")
    paragraphs = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    side = "<div class=sidebar><p>" + "Other things to read " * 12 + "</p></div>"
    for page in (
        f'<div class="content-sidebar-wrap"><main>{paragraphs}</main>{side}</div>', f'<div class="has-sidebar"><div>{paragraphs}</div>{side}</div>',
        f"<form><article>{paragraphs}</article>{side}</form>", f"<html><head><title>T</title><meta charset=utf-8><body><article>{paragraphs}</article>",
        f"<head><title>T</title><article>{paragraphs}</article>",
    ):
        assert html_text.main_text(page, tree) == text
    assert html_text.main_text(side, tree) == ""
    teaser = "<div class=related><article><p>" + "word " * 40 + "</p></article></div>"
    assert html_text.main_text(f"<main>{paragraphs}</main>{teaser}", tree) == text


def test_page_layouts():
    """Made-up pages of many layouts, each with its article marked by hand as ``@``."""
    tree = html_text.train(html_text.EXAMPLES)
    line = lambda word, n: " ".join(f"{word}{i}" for i in range(n))
    texts = [line("a", 25), line("b", 30), line("c", 20)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    links = "<ul class=menu>" + "<li><a href=/>Some place</a></li>" * 6 + "</ul>"
    comments = "<div id='comments'><h3>Comments</h3>" + f"<div class='comment-body'><p>{line('said', 60)}</p></div>" * 2 + "</div>"
    pages = {
        f'<body class="has-sidebar"><div class="no-sidebar page">{links}@{comments}</div>': body,
        f'<div class="post widget">{links}@</div><div class="widget-area"><p>{line("x", 40)}</p></div>': body,
        f"<article>@{comments}</article>": body + f'<section class="related-work"><h2>Related work</h2><p>{texts[0]}</p></section>',
        f"{comments}": "",
        f"{links}@": "<p>One short line here.</p><p>And a second short line.</p><p>The third ends it.</p>",
        f"<form id=aspnetForm action=/><header>{links}</header>@<footer><p>All rights kept.</p></footer></form>": body,
        f'<form class="login"><p>Your name and password, please</p><input></form>@{links}': body,
        f'<div class="content-sidebar-wrap"><div class="content">@</div><div class="sidebar-left"><p>{line("y", 50)}</p></div></div>': body,
        f"<table><tr><td>{links}</td><td>@</td></tr></table>": body,
        f'<main><div role="navigation">{links}</div>@<div class="share-buttons">Share this with friends</div></main>': "<h1>A title</h1>" + body,
        f'<div class="cookie-notice"><p>{line("we", 50)}</p></div><div class="story">@</div><div class="ad-slot">Buy this now</div>': body,
        f'<div><div class="newsletter-signup"><p>{line("sign", 30)}</p></div>@</div><div class="article-comments"><p>{line("z", 90)}</p></div>': body,
    }
    for page, article in pages.items():
        expected = "\n".join(re.sub("<[^>]*>", "", t) for t in re.findall(r"<(?:p|h\d)>.*?</(?:p|h\d)>", article))
        assert html_text.main_text(page.replace("@", article), tree) == expected, page[:90]


def test_licenses(spark):
    texts = ["intro\nLicensed under the apache license version 2.0", "Released under the MIT License!\nReleased under the MIT License.", None, "", "licensed", "Released under the moon by night"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.license, r.n_notices) for r in got] == [("Apache-2.0", 1), ("MIT", 2), (None, 0), (None, 0), (None, 0), (None, 0)]


def test_licenses_across_lines_and_inside_paragraphs(spark):
    """Made-up documents that hold usual wordings wrapped, on one line and inside other text."""
    wrap = lambda text: "Copyright (c) 2001 Some Body\n\n" + "\n".join(textwrap.wrap(text, 72)) + "\n\nint main() {}"
    texts = [
        wrap(license_scan.MIT_GRANT), " ".join(license_scan.MIT_GRANT.split()), wrap(license_scan.BSD_3), wrap(license_scan.BSD_2), wrap(license_scan.GPL.format("", 3)),
        "This small tool reads tables. Released under the MIT License. It was written on a rainy day, and nobody has changed it since.",
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.license, r.n_notices) for r in got] == [(name, 1) for name in ("MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause", "GPL-3.0-or-later", "MIT")]


def test_models_learn_from_labels(spark):
    """Invented words: ``grub`` is harmless alone and toxic beside ``folk``; shouting is bad quality."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        extra = [[], ["grub"], ["folk"], ["grub", "folk"]][i % 4]
        words = rng.choices(["lamo", "tiva", "runi", "sela", "dopu", "kimo"], k=12) + extra
        rng.shuffle(words)
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if i % 5 == 0 else text, int(i % 4 == 3), int(i % 5 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learn = docs.where("doc_id < 600")
    for scores, label in ((toxicity.toxicity_scores(docs, learn), "toxic"), (quality_model.quality_scores(docs, learn), "quality")):
        right = scores.join(docs, "doc_id").where("doc_id >= 600").select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.97


def _caught(texts: list[str], y: list[int], learn: int, pairs: bool = True) -> float:
    """The share of toxic texts caught among those after the first ``learn``, less the share of others flagged."""
    import numpy as np

    found, bounds = toxicity.terms(pa.array(texts[:learn]))
    model = toxicity.fit(found, bounds, np.array(y[:learn], np.float32))
    model.factors = model.factors * pairs
    flagged, y = model.score(*toxicity.terms(pa.array(texts[learn:]))) >= 0.5, np.array(y[learn:])
    return flagged[y == 1].mean() - flagged[y == 0].mean()


def test_toxic_pairs_of_harmless_words():
    """Made-up words: ``aa`` and ``bb`` say nothing alone; a text is toxic if it has both or neither."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(400)], k=20) + ["aa"] * (i % 2) + ["bb"] * (i // 2 % 2)) for i in range(1200)]
    y = [int(i % 2 == i // 2 % 2) for i in range(1200)]
    assert _caught(texts, y, 900) > 0.95
    assert _caught(texts, y, 900, pairs=False) < 0.6


def test_many_rare_insults():
    """Made-up insults, each in about ten toxic texts: more of them than any fixed number of terms would hold."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(400)], k=20) + [f"insult{rng.randrange(400)}"] * (i % 4 == 0)) for i in range(18000)]
    assert _caught(texts, [int(i % 4 == 0) for i in range(18000)], 16000) > 0.8


def test_languages_of_mixed_texts():
    import numpy as np

    texts = ["the house and the garden with those things " * 6, "das haus und der garten mit diesen dingen " * 6] * 8
    field = language_crf.fit(pa.array(texts), np.array(["en", "de"] * 8, dtype=object))
    words = language_crf.Words.of(pa.array(["the garden and those things das haus und der garten"]))
    found = field.marginals(words)[0]
    assert [field.languages[k] for k in found.argmax(axis=1)] == ["en"] * 5 + ["de"] * 5


def test_odd_and_empty_tables(spark, docs):
    """Every row has a result, and empty tables give empty results."""
    labels = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    jobs = [
        lambda d: toxicity.toxicity_scores(d, labels), lambda d: quality_model.quality_scores(d, labels), lambda d: quality_rules.judge_documents(d, labels),
        lambda d: language_crf.document_languages(d, d.select("doc_id", "lang")), license_scan.scan_licenses,
    ]
    for job in jobs:
        assert job(docs).count() == len(ROWS)
        assert job(docs.limit(0)).count() == 0
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p")], "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_pages(pages).collect()] == ["", ""]
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(docs, items).where("n_hit > 0").count() == 0
    for empty in (jaccard_join.near_duplicates(docs.limit(0)), token_files.read_token_pages(token_files.write_token_pages(docs.limit(0), tokenizer_file(), 1)), packing.pack_sequences(docs.limit(0), tokenizer_file(), 0)):
        assert empty.count() == 0


def test_languages_equal_one_chain_over_the_text():
    """Word probabilities of short texts by enumeration, and of long ones by a chain that is never cut."""
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    field = language_crf.LanguageField(["a", "b", "c"], rng.normal(0, 2, (4 * language_crf.SLOTS, 3)), rng.normal(0, 1, (3, 3)))
    texts = ["ga bu zo meu", "x", "", " ".join(rng.choice(["ga", "bu", "zo", "meu", "ka"], 300))]
    words = language_crf.Words.of(pa.array(texts))
    found, local, moves = field.marginals(words)[0], np.exp(field.evidence(words))[words.word], np.exp(field.moves)
    paths = list(itertools.product(range(3), repeat=4))
    sizes = [np.prod([local[i, k] for i, k in enumerate(p)]) * np.prod([moves[a, b] for a, b in zip(p, p[1:])]) for p in paths]
    expected = [[sum(s for p, s in zip(paths, sizes) if p[i] == k) / sum(sizes) for k in range(3)] for i in range(4)]
    assert np.allclose(found[:4], expected)
    x = local[words.bounds[3] :]
    ahead, back = [x[0] / x[0].sum()], [np.ones(3)]
    for row in x[1:]:
        ahead.append(row * (ahead[-1] @ moves))
        ahead[-1] /= ahead[-1].sum()
    for row in x[:0:-1]:
        back.append(moves @ (row * back[-1]))
        back[-1] /= back[-1].sum()
    both = np.array(ahead) * np.array(back[::-1])
    assert np.allclose(found[words.bounds[3] :], both / both.sum(axis=1, keepdims=True), atol=1e-6)
