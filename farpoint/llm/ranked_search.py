"""Rank documents for query texts by weighted term matches, without scoring every document in full.

The documents are reduced to postings of the queried terms.  Each task sorts the postings of
its documents by impact, what a term adds to a document's score, and then reads the lists of a
query side by side from the top (the NRA algorithm):

* What was read of a document is the lower bound of its score.  For each list in which it was
  not met yet, the next impact to be read there may be added; that is the upper bound.
* Once no unread document can reach the current top, only documents whose upper bound
  reaches it are followed.
* Reading ends when the bounds of all these meet: their scores, ties included, are exact then.

Only the best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.common import slices, stored
from farpoint.llm.terms import hashed_terms
from farpoint.session import read_table

QUERY_BYTES = 1 << 20
POSTINGS = 1 << 22
FIRST_DEPTH = 256


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, pa.int32()))


def term_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times`` per document: its number of terms, and which of ``terms`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, sizes = hashed_terms(batch.column("text"))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            row = np.repeat(np.arange(len(batch)), sizes)[known]
            pairs, times = np.unique(row * len(terms) + at[known], return_counts=True)
            lengths = np.bincount(pairs // len(terms), minlength=len(batch))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), _lists(pairs % len(terms), lengths), _lists(times, lengths)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"), "postings")


def best_by_bounds(docs: np.ndarray, gains: np.ndarray, spans: list[tuple[int, int]], size: int, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with the ``count`` highest sums of gains, all ties included, and their sums.

    ``docs`` and ``gains`` hold lists of falling gains, each from the begin to the end of a
    span.  Documents are numbers below ``size``; sums below ``least`` are of no interest.
    """
    low = np.zeros(size, np.int64)
    seen = np.zeros((len(spans), size), bool)
    at, ahead = [a for a, _ in spans], np.full(len(spans), np.iinfo(np.int64).max // (len(spans) + 1))
    followed, depth = None, FIRST_DEPTH
    while ahead.any():
        for k, (_, end) in enumerate(spans):
            read = slice(at[k], min(at[k] + depth, end))
            found, gain = docs[read], gains[read]
            if followed is not None:
                kept = wanted[found]
                found, gain = found[kept], gain[kept]
            low[found] += gain
            seen[k, found] = True
            at[k] = read.stop
            ahead[k] = gains[read.stop] if read.stop < end else 0
        depth *= 4
        scores = low if followed is None else low[followed]
        if len(scores) >= count:
            least = max(least, int(np.partition(scores, -count)[-count]))
        if ahead.sum() < least:
            followed = np.flatnonzero(low + ahead.sum() >= least) if followed is None else followed
            missing = ahead @ ~seen[:, followed]
            reaches = low[followed] + missing >= least
            followed = followed[reaches]
            wanted = np.zeros(size, bool)
            wanted[followed] = True
            if not missing[reaches].any():
                break
    found = np.flatnonzero(low >= least) if followed is None else followed
    return found, low[found]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``POSTINGS`` postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _ranked(docs: DataFrame, queries: list, id_type: str, count: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for each of ``queries``."""
    spark = docs.sparkSession
    hashes, sizes = hashed_terms(pa.array([q.text for q in queries], pa.string()))
    terms, at = np.unique(hashes, return_inverse=True)
    wanted = [np.unique(part) for part in np.split(at, np.cumsum(sizes)[:-1])]
    names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"item int, item_id {id_type}")
    if len(terms) == 0:
        return names.where("false").select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    index = term_index(docs, terms)
    total = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        for table in _segments(batches):
            ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy()
            tf = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 100 - 90 + 90 * n * total.documents // max(total.terms, 1)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            order = np.lexsort((-gain, term))
            order = order[gain[order] > 0]
            doc, gain, bounds = doc[order], gain[order], np.searchsorted(term[order], np.arange(len(terms) + 1))
            for k, parts in enumerate(wanted):
                spans = [(a, b) for a, b in zip(bounds[parts].tolist(), bounds[parts + 1].tolist()) if a < b]
                held_scores, held_ids = best[k]
                least = int(held_scores[-1]) if len(held_scores) == count else 1
                found, scores = best_by_bounds(doc, gain, spans, len(ids), count, least)
                scores, found = np.concatenate([held_scores, scores]), np.concatenate([held_ids, ids[found]])
                first = np.lexsort((found, -scores))[:count]
                best[k] = scores[first], found[first]
        items = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, found = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(found), pa.array(scores)], names=["item", "doc_id", "score"])

    found = index.mapInArrow(search, "item int, doc_id long, score long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents of ``doc_id, text`` rows that match each ``item_id, text`` row best.

    Returns ``item_id, rank, doc_id, score``, the highest score first and equal scores by
    ``doc_id``.  Documents that share no term of weight with an item are not ranked, so an
    item may have fewer rows or none.  Items that share an id count as one text.  Documents
    that repeat an id are ranked each by itself; those without an id are left out.  NULL has
    no terms.  Other columns are ignored.

    Queries are searched in blocks of about ``QUERY_BYTES`` of text, which bounds what the
    driver and the tasks hold of them.
    """
    queries = items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        parts.append(_ranked(docs, rows, items.schema["item_id"].dataType.simpleString(), count))
    found = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark, folder: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
