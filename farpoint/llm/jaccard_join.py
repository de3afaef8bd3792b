"""Find documents whose sets of word shingles are nearly equal, and the groups they form.

Two documents link when the Jaccard similarity of their sets reaches a threshold.  In any
fixed order of all shingles, two such sets share at least ``m`` of their first
``n - t + m`` shingles, where ``t`` is the overlap that a set of ``n`` needs.  The join uses
that twice:

* A cheap pass in hash order drops the documents whose prefix other documents hardly share.
* The rest order their shingles by rarity.  Each document picks the ``m`` that makes its
  estimated cost lowest: a longer prefix meets more documents, but these must share more of
  it before their sets are compared.

Large groups of near copies would still meet pair by pair.  So each document is first
compared with one central document, and afterwards only documents of different groups are
paired.  That skips no link that could change a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import slices, stored
from farpoint.llm.components import components
from farpoint.llm.hashing import MULTIPLIER, mix, word_hashes
from farpoint.session import read_table


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct ``words``-word shingles as sorted 64-bit hashes.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, bounds = word_hashes(texts)

    def joined(count: int) -> np.ndarray:
        total = np.full(max(0, len(hashes) - count + 1), count, np.uint64)
        for k in range(count):
            total = total * np.uint64(MULTIPLIER) + hashes[k : k + len(total)]
        return mix(total).view(np.int64)

    by_count = {words: joined(words)}
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        count = min(words, b - a)
        if count and count not in by_count:
            by_count[count] = joined(count)
        sets.append(np.unique(by_count[count][a : b - count + 1]) if count else np.empty(0, np.int64))
    return sets


def _lists(values: list[np.ndarray], kind=None) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.int64)]), kind))


def _heads(docs: DataFrame, words: int, percent: int, spare: int) -> DataFrame:
    """``row, doc_id, text_hash, n, low, high, prefix``: set size, two checksums of the set, its prefix in hash order."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            sizes = [len(s) for s in sets]
            prefixes = [s[: n + percent * n // -100 + 1 + n // spare] for s, n in zip(sets, sizes)]
            low = [int(s.sum()) for s in sets]
            high = [int(mix(s.view(np.uint64)).sum().view(np.int64)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "text_hash"]), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), _lists(prefixes)],
                names=["doc_id", "text_hash", "n", "low", "high", "prefix"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    found = rows.mapInArrow(heads, "doc_id long, text_hash long, n long, low long, high long, prefix array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "heads")


def _bit_table(tokens: DataFrame, bits_each: int = 16, largest: int = 1 << 29) -> np.ndarray:
    """A table of at most ``largest`` bits, in which the low bits of every token point at a set one."""
    size = 1 << int(min(largest, max(64, tokens.count() * bits_each)) - 1).bit_length()
    slots = tokens.selectExpr(f"token & {size - 1}L AS slot")
    found = slots.groupBy(F.expr("shiftright(slot, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _perhaps_met(heads: DataFrame, met: DataFrame, least: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``set, token`` of the heads that may have at least ``least`` of the tokens ``met``.

    Tokens are looked up in a small table of bits that every task has.  Some others point at the
    same bits, so the tokens returned are all that are in ``met`` and a few more.
    """
    table = heads.sparkSession.sparkContext.broadcast(_bit_table(met))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            tokens = batch.column("prefix").flatten().to_numpy()
            counts = batch.column("prefix").value_lengths().to_numpy()
            slot = tokens.view(np.uint64) & np.uint64(len(bits) * 64 - 1)
            hit = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            row = np.repeat(np.arange(len(counts)), counts)
            enough = np.bincount(row[hit], minlength=len(counts)) >= least(batch.column("n").to_numpy())
            hit &= enough[row]
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("row").to_numpy()[row[hit]]), pa.array(tokens[hit])], names=["set", "token"])

    return heads.select("row", "n", "prefix").mapInArrow(look_up, "set long, token long")


def _shared(postings: DataFrame) -> DataFrame:
    """The ``set, token`` rows whose token other sets have too, with the number of sets as ``df``."""
    counts = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return postings.join(counts, "token")


def _profiles(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Per set that may have a partner: its shared tokens, rarest first, and the prefix it is found by.

    Columns ``set, n, e`` (number of shared tokens), ``centre`` (how many sets have its
    tokens, on average), ``tokens, prefix, m`` (shared prefix tokens that a partner needs).
    """
    grouped = shared.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("found")).join(sizes, "set")
    grouped = grouped.where(F.size("found") * 100 >= F.col("n") * percent)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = batch.column("found"), batch.column("n").to_pylist()
            ends = found.offsets.to_numpy()
            dfs, tokens = (found.values.field(k).to_numpy() for k in (0, 1))
            prefixes, needed, centre = [], [], []
            for a, b, n in zip(ends[:-1], ends[1:], sizes):
                overlap = -(-percent * n // 100)
                skipped = int(b - a) - overlap
                met = np.cumsum(dfs[a:b] - 1)[skipped:]
                m = int(np.argmin(met * (1 + n / np.arange(1, len(met) + 1)))) + 1
                prefixes.append(tokens[a : a + skipped + m])
                needed.append(m)
                centre.append(dfs[a:b].sum() / n)
            lists = pa.ListArray.from_arrays(found.offsets, pa.array(tokens))
            columns = [batch.column("set"), batch.column("n"), pa.array(np.diff(ends).astype(np.int64)), pa.array(centre, pa.float64()), lists, _lists(prefixes), pa.array(needed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["set", "n", "e", "centre", "tokens", "prefix", "m"])

    return stored(grouped.mapInArrow(choose, "set long, n long, e long, centre double, tokens array<long>, prefix array<long>, m long"), "profiles")


def _similar(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= (n_a + n_b) * percent


def _verified(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough; tokens that only one set has can't be in common.

    Sets are compared only if their prefixes share as many tokens as one of the two needs.
    """
    for side in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ("tokens", "prefix", "m"))), side)
    pairs = pairs.where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("m_a", "m_b"))
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.where(_similar(overlap, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _links(profiles: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect exactly the sets which similar pairs connect."""
    # If a token is the first that two sets share, they have no more in common than what follows it.
    postings = profiles.select("set", "n", "centre", "e", F.posexplode("prefix").alias("at", "token"))
    postings = postings.select("set", "n", "centre", "token", (F.col("e") - F.col("at")).alias("rest"))
    hubs = postings.groupBy("token").agg(F.max(F.struct("centre", "set"))["set"].alias("hub"))
    near = postings.select("set", "token").join(hubs, "token").where("set <> hub").groupBy("set", "hub").count()
    near = near.groupBy("set").agg(F.max(F.struct("count", "hub"))["hub"].alias("b")).withColumnRenamed("set", "a")
    links = stored(_verified(near, profiles, percent), "near")

    groups = components(links)
    grouped = postings.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    grouped = stored(grouped, "grouped")
    tokens = grouped.groupBy("token").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least"), F.max(F.struct("centre", "root"))["root"].alias("main"))
    mixed = grouped.join(tokens.where("low < high").drop("low", "high"), "token")
    others = mixed.where(F.col("root") != F.col("main")).where(_similar(F.col("rest"), F.col("n"), F.col("least"), percent))
    a, b = others.alias("a"), mixed.alias("b")
    overlap = F.least("a.rest", "b.rest")
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root")) & _similar(overlap, F.col("a.n"), F.col("b.n"), percent))
    low, high = F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")
    return links.unionByName(_verified(pairs.select(low, high).distinct(), profiles, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``doc_id, text`` rows by links of Jaccard similarity ``percent`` / 100 or more.

    Returns ``doc_id, n_shingles, component_id`` for every row; ``component_id`` is the least
    ``doc_id`` reachable by links, the document's own included.  Texts that are NULL, empty
    or without words link with nothing, and so do rows without an id.  Rows that repeat an id
    with other texts keep their own texts and links.  Other columns are ignored.
    """
    spare = 12
    heads = _heads(docs, words, percent, spare)
    distinct = stored(
        heads.where("n > 0 and doc_id is not null").groupBy("low", "high").agg(
            F.min("row").alias("set"), F.min("doc_id").alias("first"), F.min("n").alias("n"), F.min(F.struct("row", "doc_id", "text_hash")).alias("from")),
        "sets",
    )
    # A token tells of a partner if different sets have it; copies of one set have the same checksums.
    usable = heads.where("n > 0 and doc_id is not null")
    postings = usable.select(F.xxhash64("low", "high").alias("content"), F.explode("prefix").alias("token"))
    met = postings.groupBy("token").agg(F.min("content").alias("one"), F.max("content").alias("other")).where("one < other").select("token")
    met = stored(met, "met")
    # A partner may be smaller, with a shorter prefix.
    least = lambda n: 1 + -(-n * percent // 100) // spare
    known = _perhaps_met(usable, met, least).join(met, "token").groupBy("set").agg(F.count("*").alias("met"))
    alive = known.join(distinct, "set").where(F.col("met") >= 1 + F.floor(F.ceil(F.col("n") * percent / 100) / spare))
    alive = stored(alive.select("set", "n", "from.doc_id", "from.text_hash"), "alive")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("set"), _lists(shingle_sets(batch.column("text"), words))], names=["set", "tokens"])

    # Repeated rows give the same text again, and need no new shuffle to count once.
    keys = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").join(alive.drop("n"), keys)
    texts = texts.groupBy(*keys, "set").agg(F.first("text").alias("text")).select("set", "text")
    sets = stored(texts.mapInArrow(tokens, "set long, tokens array<long>"), "tokens")
    profiles = _profiles(_shared(sets.select("set", F.explode("tokens").alias("token"))), alive.select("set", "n"), percent)
    groups = components(_links(profiles, percent)).withColumnRenamed("node", "set")
    rooted = distinct.join(groups, "set", "left").withColumn("root", F.coalesce("root", "set"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(first, "root").select("low", "high", "component_id"), "components")
    found = heads.select("doc_id", F.col("n").alias("n_shingles"), "low", "high").join(named, ["low", "high"], "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"))


def similar_documents(spark, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)
