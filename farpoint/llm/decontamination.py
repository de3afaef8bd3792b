"""Find passages of benchmark items in documents.

An item is cut into windows of consecutive words, and a document is searched for whole
windows.  A document that holds a window holds each shingle of three neighbouring words in
it.  One pass over the texts finds where any of the items' shingles occur.  Windows with a
shingle that occurs nowhere are dropped, and each other one is looked up by its rarest
shingle alone.  Where that occurs, the window would have to begin so many words before.
Positions too near the document's bounds can't hold it; for the others the words themselves
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.common import stored
from farpoint.session import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# In ASCII, letters and digits make words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Folded text has no capitals, so this word can only be the end that marks a text's length.
END = "Z"
SHINGLE = 3
SLOTS = 1 << 21


def folded(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows of ``item_id, text`` rows: ``window, length`` and ``items``, the ids that have it."""
    text = F.trim(F.regexp_replace(folded(F.col("text")), SEPARATORS, " "))
    cut = stored(items.select(F.col("item_id").cast("string"), F.split(text, " ").alias("w")).where("w[0] <> ''"), "items")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    windows = cut.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), width).alias("w"))
    return windows.groupBy("w").agg(F.collect_set("item_id").alias("items")).withColumn("window", F.monotonically_increasing_id())


def _shingles(rows: DataFrame, words: str, *kept: str) -> DataFrame:
    """``at`` and the ``SHINGLE`` words from there on as ``run``, for each of the ``words``; the last ones have NULLs."""
    shifted = (F.slice(words, k + 1, F.size(words)) for k in range(SHINGLE))
    return rows.select(*kept, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))


def _key(count: int) -> Column:
    """A hash of the first ``count`` words of ``run``; missing words leave it as it is."""
    return F.xxhash64(*(F.col("run")[str(k)] for k in range(count)))


def window_shingles(windows: DataFrame) -> DataFrame:
    """``window, length, at, key`` for each shingle of the windows; shorter windows are one shingle."""
    runs = _shingles(windows.withColumn("length", F.size("w")), "w", "window", "length")
    return runs.where(F.col("at") <= F.greatest(F.col("length") - SHINGLE, F.lit(0))).select("window", "length", "at", _key(SHINGLE).alias("key"))


def rarest_shingles(shingles: DataFrame, met: DataFrame) -> DataFrame:
    """``window, length, place, key``: the rarest shingle of each window whose shingles all occur, and its position."""
    counts = met.groupBy("key").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "at")
    chosen = shingles.join(counts, "key", "left").groupBy("window", "length").agg(F.min(rarity).alias("r"))
    return chosen.where("r.count > 0").select("window", "length", F.col("r.at").alias("place"), "r.key")


def perhaps_among(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``texts`` whose ``text_hash`` is among the ``chosen``, and a few others.

    Hashes are compared by one of ``SLOTS`` remainders.  So the table that every task gets stays
    small, and a join that follows needs to shuffle few texts.
    """
    slot = F.col("text_hash").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    return texts.withColumn("slot", slot).join(F.broadcast(chosen.select(slot).distinct()), "slot", "left_semi").drop("slot")


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """How many words of each ``doc_id, text`` row lie in windows of the ``item_id, text`` rows.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``: the items with
    occurring windows are counted, and their sorted ids hashed.  An item of fewer words than
    ``width`` is one window, one without words has none.  A document is contaminated if at
    least a twentieth of its words, and one, is hit.  NULL texts have no words.  Rows that
    repeat an id are judged by themselves.  Other columns are ignored.
    """
    windows = stored(item_windows(items, width), "windows")
    shingles = stored(window_shingles(windows), "shingles")
    lengths = sorted(r[0] for r in shingles.select(F.least("length", F.lit(SHINGLE))).distinct().collect())

    text = F.coalesce("text", F.lit(""))
    row = ["known", "id", "text_hash"]
    known, number = F.col("doc_id").isNotNull().alias("known"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id")
    keyed = docs.select(known, number, F.xxhash64("text").alias("text_hash"), text.alias("text"), text.rlike(rf"^(\z|{SEPARATORS})").cast("int").alias("skipped"))
    words = keyed.select(*row, "skipped", F.split(F.concat(folded(F.col("text")), F.lit(" " + END)), SEPARATORS).alias("words"))
    words = words.withColumn("end", F.size("words") - 1)
    # The row of a text's end is kept for its length.  Its key is its own, so that no key has a row of every text.
    last = F.col("at") == F.col("end")
    own = F.xxhash64(*row, "end")
    runs = _shingles(words, "words", *row, "skipped", "end")
    if len(lengths) > 1:
        keys = F.explode(F.when(last, F.array(own)).otherwise(F.array(*(_key(n) for n in lengths))))
    else:
        keys = F.when(last, own).otherwise(_key(*lengths or [SHINGLE]))
    wanted = shingles.select("key", F.lit(True).alias("wanted")).distinct()
    met = runs.select(*row, "skipped", "end", "at", keys.alias("key")).join(wanted, "key", "left").where(F.col("wanted") | last)
    met = stored(met.drop("wanted"), "met")
    sizes = met.where(last).select(*row, (F.col("end") - F.col("skipped")).cast("long").alias("n_words"))

    met = met.where(~last)
    probes = stored(rarest_shingles(shingles, met), "probes")
    possible = met.join(probes, "key").withColumn("start", F.col("at") - F.col("place")).where("start >= skipped and start + length <= end")
    possible = stored(possible.select(*row, "window", "length", "start").distinct(), "possible")
    texts = perhaps_among(keyed.select(*row, "text"), possible).join(possible.select(*row).distinct(), row).groupBy(*row).agg(F.first("text").alias("text"))
    split = stored(texts.select(*row, F.split(folded(F.col("text")), SEPARATORS).alias("words")), "suspects")
    found = possible.join(split, row).join(windows.select("window", "w", "items"), "window")
    found = stored(found.where(F.slice("words", F.col("start") + 1, F.col("length")) == F.col("w")).select(*row, "start", "length", "items"), "found")

    before = F.max(F.col("start") + F.col("length")).over(Window.partitionBy(*row).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("length")
    spans = found.groupBy(*row, "start").agg(F.max("length").alias("length"))
    hit = spans.select(*row, F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)).alias("new")).groupBy(*row).agg(F.sum("new").alias("n_hit"))
    names = found.select(*row, F.explode("items").alias("item")).groupBy(*row).agg(F.sort_array(F.collect_set("item")).alias("names"))
    judged = sizes.join(hit.join(names, row), row, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("names", F.array().cast("array<string>"))
    return judged.select(
        F.when(F.col("known"), F.col("id")).alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark, folder: str) -> DataFrame:
    """All ``documents`` searched for 13-word windows of the ``benchmark`` items."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
