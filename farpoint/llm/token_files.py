"""Token ids of documents as pages of patched frame-of-reference blocks in Parquet.

A page holds the ids of consecutive documents.  Its ids are cut into blocks of 256.  Each
block stores its smallest id, and every id's distance from it in as many bits as cover
``percentile`` of the block, one bit plane after the other.  The ids beyond that width are
kept whole in an exception list.  ``starts`` says where each block begins, so a reader can
unpack any block by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.common import slices, stored, tokenizer_file
from farpoint.llm.encoding import WordEncoder
from farpoint.session import read_table

BLOCK = 256
PAGE_BYTES = 1 << 20
PAGE_SCHEMA = """shard int, page int, first long, doc_ids array<long>, lengths array<long>, n_ids long,
    minimums array<int>, widths array<int>, starts array<long>, packed binary,
    exceptions_at array<long>, exceptions array<int>"""


def pack(ids: np.ndarray, percentile: float = 0.9) -> dict:
    """The block columns of a page for ``ids`` (below 2**31, any number of them)."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, ids.dtype)
    padded[: len(ids)] = ids
    blocks = padded.reshape(n_blocks, BLOCK)
    minimums = blocks.min(axis=1, initial=np.iinfo(ids.dtype).max) if n_blocks else np.empty(0, ids.dtype)
    rest = blocks - minimums[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    typical = np.partition(rest, rank, axis=1)[:, rank] if n_blocks else minimums
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    too_wide = (rest.astype(np.int64) >> widths[:, None]) > 0
    exceptions_at = np.flatnonzero(too_wide.reshape(-1)[: len(ids)])
    sizes = widths * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for bit in range(int(widths.max(initial=0))):
        rows = np.flatnonzero(widths > bit)
        plane = np.packbits((rest[rows] >> rest.dtype.type(bit)) & rest.dtype.type(1) != 0, axis=1)
        at = (starts[rows] + bit * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)
        packed[at] = plane
    return {
        "n_ids": len(ids), "minimums": minimums.astype(np.int32), "widths": widths.astype(np.int32), "starts": starts,
        "packed": packed.tobytes(), "exceptions_at": exceptions_at, "exceptions": ids[exceptions_at].astype(np.int32),
    }


def unpack(page: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; by default all) of a page as unsigned 32-bit integers."""
    minimums, widths, starts = (np.asarray(page[k])[first:last] for k in ("minimums", "widths", "starts"))
    packed = np.frombuffer(page["packed"], np.uint8)
    out = np.zeros((len(widths), BLOCK), np.uint32)
    for bit in range(int(widths.max(initial=0))):
        rows = np.flatnonzero(widths > bit)
        at = (starts[rows] + bit * (BLOCK // 8))[:, None] + np.arange(BLOCK // 8)
        plane = np.unpackbits(packed[at], axis=1).astype(np.uint32) << np.uint32(bit)
        if len(rows) == len(out):
            out |= plane
        else:
            out[rows] |= plane
    ids = (out + minimums.astype(np.uint32)[:, None]).reshape(-1)[: page["n_ids"] - first * BLOCK]
    at = np.asarray(page["exceptions_at"], np.int64) - first * BLOCK
    inside = (at >= 0) & (at < len(ids))
    ids[at[inside]] = np.asarray(page["exceptions"], np.uint32)[inside]
    return ids


def write_token_pages(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``doc_id, text`` rows and write their pages in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a NULL text has that id alone.  Rows with equal
    ids follow each other by text, NULL ids come first.  Returns the table of pages.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        schema = pa.schema([
            ("shard", pa.int32()), ("page", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("minimums", pa.list_(pa.int32())),
            ("widths", pa.list_(pa.int32())), ("starts", pa.list_(pa.int64())), ("packed", pa.binary()),
            ("exceptions_at", pa.list_(pa.int64())), ("exceptions", pa.list_(pa.int32())),
        ])
        for number, batch in enumerate(slices(batches, "text", PAGE_BYTES)):
            ids, bounds = encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            row = pack(ids) | {
                "shard": shard, "page": number, "first": first,
                "doc_ids": batch.column("doc_id").to_pylist(), "lengths": np.diff(bounds) + 1,
            }
            first += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema)

    return stored(ordered.mapInArrow(pages, PAGE_SCHEMA), "token_pages")


def read_token_pages(pages: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32``, from the stored pages alone.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit integers.
    """
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                page = {c: batch.column(c)[k] for c in batch.schema.names}
                page = {c: v.values.to_numpy() if isinstance(v, pa.ListScalar) and c != "doc_ids" else v for c, v in page.items()}
                page |= {"packed": page["packed"].as_buffer(), "n_ids": page["n_ids"].as_py()}
                data = memoryview(unpack(page).astype("<u4").tobytes())
                ends = np.cumsum(page["lengths"])
                starts = ends - page["lengths"]
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        page["doc_ids"].values, pa.array(np.full(len(sums), page["shard"].as_py(), np.int32)),
                        pa.array(starts + page["first"].as_py()), pa.array(page["lengths"]), pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"],
                )

    found = pages.mapInArrow(documents, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark, folder: str) -> DataFrame:
    """Write the token pages of all ``documents`` and describe each document as read back from them."""
    return read_token_pages(write_token_pages(read_table(spark, folder, "documents"), tokenizer_file(), end_id=1))
