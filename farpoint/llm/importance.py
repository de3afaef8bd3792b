"""Draw the documents that resemble a target collection most, by importance resampling.

Texts become counts over hashed feature buckets.  A bucket's gain is the logarithm of how much
likelier it is in the target than in the documents, and a document's weight the mean gain of
its features.  Noise that depends on the id alone is added to the weight, and the highest
scores are drawn: a sample without replacement, in proportion to the exponential weights.

Sums of gains are exact integers, taken bit-sliced: the counts of a document are planes of
bits, one bit for each bucket, and so are the signed gains.  The bits that two planes share are
counted at once and weighted by the planes' powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.common import slices, stored
from farpoint.llm.hashing import hash_spans, utf8
from farpoint.llm.terms import term_spans
from farpoint.session import read_table

REMEMBERED = 1 << 22
DOCUMENTS = 512


class Buckets:
    """The bucket of each term: the checksum of its lower-case form, modulo ``count``.

    Each distinct term is summed once and remembered by its hash; past ``REMEMBERED`` terms
    the memory starts anew, which changes the time taken and nothing else.
    """

    def __init__(self, count: int):
        self.count = count
        self.known: dict[int, int] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all terms of ``texts``, and the number of terms of each text."""
        data, bounds = utf8(texts)
        begins, ends = term_spans(data, bounds)
        keys, first, inverse = np.unique(hash_spans(data, begins, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        raw = data.tobytes().lower()
        buckets = np.empty(len(keys), np.int32)
        for k, (key, a, b) in enumerate(zip(keys.tolist(), begins[first].tolist(), ends[first].tolist())):
            found = self.known.get(key)
            if found is None:
                found = self.known[key] = crc32(raw[a:b]) % self.count
            buckets[k] = found
        return buckets[inverse], np.diff(np.searchsorted(begins, bounds))


def bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, n_features, buckets`` of ``doc_id, text`` rows, with one bucket for each term."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Buckets(buckets)
        for batch in slices(batches, "text"):
            found, sizes = bucket(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), lists], names=["doc_id", "n_features", "buckets"])

    return rows.mapInArrow(hashed, "doc_id long, n_features long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket has in all rows."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bit_planes(cells: np.ndarray, values: np.ndarray, rows: int, width: int) -> list[np.ndarray]:
    """The bits of positive ``values``, which lie at ``cells`` of a table of zeros: plane k packs the bits of 2**k."""
    planes = []
    while len(cells):
        bits = np.zeros(rows * width, bool)
        bits[cells[values & 1 > 0]] = True
        planes.append(np.packbits(bits).view(np.uint64).reshape(rows, -1))
        values = values >> 1
        cells, values = cells[values > 0], values[values > 0]
    return planes


def summed_gains(rows: np.ndarray, buckets: np.ndarray, size: int, gains: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the exact sum of ``gains`` over its ``buckets``, from the bits that planes share."""
    width = -(-len(gains) // 64) * 64
    signed = []
    for sign in (1, -1):
        at = np.flatnonzero(sign * gains > 0)
        signed += [(sign << k, plane) for k, plane in enumerate(bit_planes(at, sign * gains[at], 1, width))]
    total = np.zeros(size, np.int64)
    for k, plane in enumerate(bit_planes(*np.unique(rows * width + buckets, return_counts=True), size, width)):
        held = np.flatnonzero(plane.any(axis=1))
        for power, gain in signed:
            total[held] += (power << k) * np.bitwise_count(plane[held] & gain).sum(axis=1, dtype=np.int64)
    return total


def weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: the mean gain of each row's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, DOCUMENTS) for at in range(0, len(whole), DOCUMENTS)):
                sizes = batch.column("n_features").to_numpy()
                rows = np.repeat(np.arange(len(batch)), sizes)
                weight = summed_gains(rows, batch.column("buckets").flatten().to_numpy(), len(batch), gains) // np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "n_features"]), pa.array(weight)], names=["doc_id", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """A Gumbel variable in thousandths that depends on ``doc_id`` and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` % of ``doc_id, text`` rows that a draw towards the ``text`` rows of ``target`` takes.

    Returns ``doc_id, n_features, weight, score, rank`` for every row; ``rank`` is NULL for
    those not drawn.  Only rows with at least ``least`` terms take part.  Equal scores rank by
    ``doc_id``.  NULL texts have no terms and weight 0.  Rows without an id have no score and
    aren't drawn.  Rows that repeat an id take part each by itself.  Other columns are ignored.
    """
    features = stored(bucketed(docs.select(F.col("doc_id").cast("long"), "text"), buckets), "features")
    wanted = bucketed(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets)
    s, t = bucket_counts(features, buckets).astype(float), bucket_counts(wanted, buckets).astype(float)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)
    scored = stored(weighted(features, gains).withColumn("score", F.col("weight") + _noise(seed)), "scores")

    taking = (F.col("n_features") >= least) & F.col("score").isNotNull()
    drawn = scored.where(taking).count() * percent // 100
    # Scores are whole thousandths of a logarithm, so there are some ten thousands of them at any size.
    counts = scored.where(taking).groupBy("score").count()
    above = F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("score", F.coalesce(above, F.lit(0)).alias("before")).where(F.col("before") < drawn)
    placed = scored.join(F.broadcast(before), "score", "left").withColumn("before", F.when(taking, F.col("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    near = placed.where("before is not null").select(*columns, place.cast("long").alias("place"))
    near = near.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return near.unionByName(placed.where("before is null").select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(spark, folder: str) -> DataFrame:
    """Draw a tenth of the ``documents`` towards the ``benchmark`` texts."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
