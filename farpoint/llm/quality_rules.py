"""Keep or reject documents by simple text statistics, with cutoffs that protect good documents.

Each rule rejects documents whose rate of symbols, repeated lines or repeated words lies
above a cutoff.  Cutoffs are used only if documents labelled good show that they reject few
of them: in each language the exact binomial test must rule out, at a given error
probability, that a greater share than allowed is rejected.

Cutoffs are tested from loose to strict up to the first failure, so the number of cutoffs
does not divide the error probability (fixed-sequence testing); the number of languages does.
One sequence tests a common cutoff of all rules against the whole allowed share: with four
languages about 220 good documents can prove it.  Three more test each rule alone against a third of
the share, which takes some 1,200 documents but finds each rule's own cutoff.  Both results
hold at once, and each language gets the one that rejects more of its documents.  Where
labels are too few for either, nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import stored
from farpoint.session import read_table

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
RULES = {"symbols": "n_symbols / n_words", "lines": "n_dup_lines / n_words", "repeats": "n_repeat_words / n_words"}
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45]
# The part of the error probability that goes to the common cutoff; the single rules share the rest.
COMMON_PART = 0.9


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more."""
    last = F.size(words) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(last < 1, F.lit(0)).otherwise(let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h))))


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs again.

    Sorting hashes with the position in their low bits brings equal windows together; the
    whole hashes of neighbours are then compared.
    """
    def positions(mask: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))
        places = F.transform(keys, lambda k: k.bitwiseAND(mask).cast("int"))
        return let(places, lambda p: F.sort_array(F.filter(p, lambda at, k: F.coalesce(
            (F.get(hashes, at) == F.get(hashes, F.get(p, k - 1))) | (F.get(hashes, at) == F.get(hashes, F.get(p, k + 1))), F.lit(False)))))

    mask = F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long") - 1
    start = F.struct(F.lit(-3).alias("at"), F.lit(0).alias("total"))
    return F.aggregate(let(mask, positions), start, lambda s, at: F.struct(at.alias("at"), (s["total"] + F.least(at - s["at"], F.lit(3))).alias("total")), lambda s: s["total"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of characters other than the space and U+0009 to U+000D; NULL has none.
    """
    text = F.coalesce("text", F.lit(""))
    in_words = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> list[Column]:
        return F.struct(F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"), _repeated(words).cast("long").alias("n_repeat_words"))

    found = F.struct(
        let(F.split(F.btrim(text, F.lit(SPACE)), r"[\x20\x09-\x0D]+"), counts).alias("words"),
        let(in_words, lambda t: F.struct(F.length(t).cast("long").alias("all"), F.length(F.translate(t, SYMBOLS, "")).cast("long").alias("plain"))).alias("chars"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )
    # Unnesting a row by a generator keeps the optimiser from computing it once per column.
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(*rest, F.inline(F.array(found)).alias("words_", "chars_", "n_dup_lines"))
    return rows.select(
        *rest, "words_.n_words", F.col("chars_.all").alias("word_chars"), (F.col("chars_.all") - F.col("chars_.plain")).alias("n_symbols"),
        "n_dup_lines", "words_.n_repeat_words")


def _tail(n: Column, k: Column, rate: float) -> Column:
    """The probability of at most ``k`` of ``n`` when each has probability ``rate``; 1 if ``k`` is no less than expected."""
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("term"), F.exp(n * F.log(F.lit(1 - rate))).alias("total"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i * (rate / (1 - rate)))
        return F.struct(term.alias("term"), (s["total"] + F.exp(term)).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.aggregate(steps, start, add, lambda s: s["total"]))


def _above(cutoffs: str) -> Column:
    """Whether a document lies above any of the ``cutoffs``, a struct with a field for each rule."""
    return F.greatest(*(F.coalesce(F.expr(f"{rate} > {cutoffs}.max_{rule}"), F.lit(False)) for rule, rate in RULES.items()))


def certified_cutoffs(good: DataFrame, allowed: float, error: float, docs: DataFrame | None = None) -> DataFrame:
    """Per ``stratum`` the least proven cutoff of each rule, from statistics of good documents.

    ``allowed`` is the share of good documents that all rules together may reject, ``error``
    the probability that the cutoffs of any stratum reject more.  Of a stratum's common and
    single cutoffs those are taken that reject more of ``docs``, or of ``good`` without them.
    """
    tested = RULES | {"common": f"greatest({', '.join(RULES.values())})"}
    rates = F.array(*(F.struct(F.lit(rule).alias("rule"), F.expr(rate).alias("rate")) for rule, rate in tested.items()))
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    tests = good.select("stratum", F.inline(rates)).groupBy("stratum", "rule").agg(
        F.count("*").alias("n"), F.array(*(F.count_if(F.col("rate") > c) for c in CUTOFFS)).alias("rejected"))
    tests = tests.select("stratum", "rule", "n", F.inline(F.arrays_zip(cutoffs.alias("cutoff"), F.col("rejected"))).alias("cutoff", "k"))
    strata = good.select("stratum").distinct().agg(F.count("*").alias("strata"))
    n, k = F.col("n"), F.col("k")
    # A looser cutoff rejects no more, so all those before the least proven one are proven too.
    chance = F.when(F.col("rule") == "common", _tail(n, k, allowed) / COMMON_PART).otherwise(_tail(n, k, allowed / len(RULES)) * len(RULES) / (1 - COMMON_PART))
    proven = tests.join(F.broadcast(strata)).where(chance * F.col("strata") <= error)
    least = lambda rule: F.min(F.when(F.col("rule") == rule, F.col("cutoff")))
    found = stored(proven.groupBy("stratum").agg(
        F.struct(*(least(rule).alias(f"max_{rule}") for rule in RULES)).alias("single"),
        F.struct(*(least("common").alias(f"max_{rule}") for rule in RULES)).alias("common")), "proven")
    counts = (docs or good).join(found, "stratum").groupBy("stratum", "single", "common").agg(
        F.count_if(_above("single")).alias("by_single"), F.count_if(_above("common")).alias("by_common"))
    return counts.select("stratum", F.when(F.col("by_common") > F.col("by_single"), F.col("common")).otherwise(F.col("single")).alias("cutoffs")).select("stratum", "cutoffs.*")


def judge_documents(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Statistics and verdict for each ``doc_id, text, lang`` row, by ``doc_id, quality`` labels (1 is good).

    ``base_failed`` marks fewer than 50 words, or more than half of them repeated; such
    documents are never ``kept``.  The others are kept unless they lie above a cutoff of
    their language.  NULL languages are a stratum of their own.  Without labels every
    document that passes the base rules is kept.
    """
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    stats = text_statistics(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum")))
    stats = stored(stats.withColumn("base_failed", (n < 50) | (repeated * 100 > n * 50)), "statistics")
    good = stats.where("not base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = certified_cutoffs(good, allowed, error, stats.where("not base_failed"))
    judged = stats.join(stored(cutoffs.select("stratum", F.struct(*(f"max_{rule}" for rule in RULES)).alias("cutoffs")), "cutoffs"), "stratum", "left")
    kept = F.when(F.col("base_failed"), False).otherwise(~_above("cutoffs"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def document_quality(spark, folder: str) -> DataFrame:
    """All ``documents`` judged by rules whose cutoffs the quality ``labels`` prove safe."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
