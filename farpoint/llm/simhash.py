"""Group documents whose 64-bit fingerprints differ in few bits.

A fingerprint sums up the hashes of a text's word shingles: each bit is the majority of that
bit over all of them.  Two fingerprints that differ in at most ``RADIUS`` bits agree in at
least six of their eight bytes, so they are compared only where six bytes are equal.  Such a
block leaves two bytes open: it never holds more than 65,536 distinct fingerprints, however
many documents are copies of each other.

Inside the blocks the open bits are stored vertically, one plane of bits for each of them.
Distances of 64 pairs at a time are then counted by carry-save adders on whole words, and
words whose pairs all lie beyond the radius are given up before their last planes are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farpoint.llm.common import slices, stored
from farpoint.llm.components import components
from farpoint.session import read_table

RADIUS = 2
SEED = 42
OPEN_BYTES = np.array(list(combinations(range(8), RADIUS)))
# For each choice of open bytes, the bits of all others.
MASKS = ~(np.uint64(255) << (OPEN_BYTES.astype(np.uint64) * np.uint64(8))).sum(axis=1, dtype=np.uint64).view(np.int64)
SHINGLES = 1 << 17
ROWS = 1 << 20
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, words: int) -> int:
    """The majority of each bit over the hashes of all ``words``-word shingles; 0 without words."""
    parts = text.lower().split()
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends + 1])[: max(len(parts) - words + 1, min(len(parts), 1))].tolist()
    ends = ends[words - 1 :].tolist() or [len(joined)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES):
        spans = zip(starts[at : at + SHINGLES], ends[at : at + SHINGLES])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` of ``doc_id, text`` rows, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.large_string()).cast(pa.large_binary())
            found = [fingerprint(text.as_py() or b"", words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long"), "fingerprints")


def _planes(bits: np.ndarray) -> np.ndarray:
    """64 rows to a word, the first in the lowest bit; a spare word at the end."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8 + 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)])).view("<u8")


def _ahead(plane: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """The bits ``by`` rows after those of ``words``; rows past the end give zeros."""
    skip, shift = divmod(by, 64)
    last = len(plane) - 1
    out = plane[np.minimum(words + skip, last)] >> np.uint64(shift)
    if shift:
        out |= plane[np.minimum(words + skip + 1, last)] << np.uint64(64 - shift)
    return out


def close_rows(values: np.ndarray, ends: np.ndarray, width: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows in the same block whose ``values`` of ``width`` bits differ in at most ``radius``.

    Blocks are runs of rows; ``ends`` has the end of each row's block.
    """
    planes = _planes((values >> np.arange(width, dtype=values.dtype)[:, None]) & 1)
    left = ends - np.arange(len(ends)) - 1
    # A counter that starts here runs over exactly when a distance exceeds the radius.
    size = max(1, int(radius).bit_length())
    start = (1 << size) - 1 - radius
    first, second = [], []
    for by in range(1, int(left.max(initial=0)) + 1):
        paired = _planes(left >= by)
        words = np.flatnonzero(paired)
        beyond = ~paired[words]
        counter = [np.full(len(words), ALL if start >> k & 1 else 0, np.uint64) for k in range(size)]
        for k, plane in enumerate(planes):
            carry = plane[words] ^ _ahead(plane, words, by)
            for j, digit in enumerate(counter):
                counter[j], carry = digit ^ carry, digit & carry
            beyond |= carry
            if k % 4 == 3:
                alive = beyond != ALL
                if not alive.all():
                    words, beyond, counter = words[alive], beyond[alive], [digit[alive] for digit in counter]
        hits = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(hits)
        first.append(words[at] * 64 + bit)
        second.append(first[-1] + by)
    return np.concatenate([*first, np.empty(0, np.int64)]), np.concatenate([*second, np.empty(0, np.int64)])


def least_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each row the least row that the links ``a, b`` connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, root[a], low)
        np.minimum.at(moved, root[b], low)
        moved = np.minimum(moved, moved[moved])
        if (moved == root).all():
            return root
        root = moved


def _open_values(prints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The bytes that ``masks`` leave open, side by side."""
    columns = prints.astype("<i8").view(np.uint8).reshape(-1, 8).astype(np.uint32)
    order = np.argsort(MASKS)
    taken = OPEN_BYTES[order][np.searchsorted(MASKS[order], masks)]
    rows = np.arange(len(prints))
    return sum(columns[rows, taken[:, k]] << np.uint32(8 * k) for k in range(RADIUS))


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct ``fingerprint`` values which close pairs connect."""
    blocks = prints.select("fingerprint", F.explode(F.lit(MASKS.tolist())).alias("mask"))
    block = F.col("fingerprint").bitwiseAND(F.col("mask"))
    blocks = blocks.repartition("mask", block).sortWithinPartitions("mask", block)

    def compare(held: pa.Table) -> pa.RecordBatch:
        prints, masks = held.column("fingerprint").to_numpy(), held.column("mask").to_numpy()
        edges = np.flatnonzero(_changes(prints, masks))
        sizes = np.diff(np.append(edges, len(prints)))
        shared = np.repeat(sizes > 1, sizes)
        prints, masks, sizes = prints[shared], masks[shared], sizes[sizes > 1]
        # Blocks of like size go together, so that short ones don't wait for long ones.
        links = []
        for power in np.unique(np.log2(sizes).astype(int)):
            group = np.log2(sizes).astype(int) == power
            rows = np.repeat(group, sizes)
            ends = np.repeat(np.cumsum(sizes[group]), sizes[group])
            a, b = close_rows(_open_values(prints[rows], masks[rows]), ends, 8 * RADIUS, RADIUS)
            root = least_reachable(a, b, len(ends))
            linked = np.flatnonzero(root != np.arange(len(root)))
            links.append(np.stack([prints[rows][linked], prints[rows][root[linked]]]))
        found = np.concatenate([np.empty((2, 0), np.int64), *links], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= ROWS:
                table = pa.Table.from_batches(held)
                last = int(np.flatnonzero(_changes(*(table.column(c).to_numpy() for c in ("fingerprint", "mask"))))[-1])
                yield compare(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
                size = len(table) - last
        if held:
            yield compare(pa.Table.from_batches(held))

    return blocks.mapInArrow(linked, "a long, b long")


def _changes(prints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Whether each row begins a new block."""
    block = prints & masks
    new = np.ones(len(block), bool)
    new[1:] = (block[1:] != block[:-1]) | (masks[1:] != masks[:-1])
    return new


def similar_fingerprints(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group ``doc_id, text`` rows by links between fingerprints that differ in at most two bits.

    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16 hexadecimal digits, and
    the least ``doc_id`` reachable by links, the document's own included.  Words lie between
    white space, A-Z count as a-z, and repeated shingles count each time.  A text of fewer
    words is one shingle.  NULL and texts without words have fingerprint 0, which links like
    any other.  Rows that repeat an id keep their own fingerprints; rows without an id get a
    group's id but never give one.  Other columns are ignored.
    """
    found = fingerprints(docs, words)
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(close_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def fingerprint_groups(spark, folder: str) -> DataFrame:
    """Groups of ``documents`` by fingerprints of their three-word shingles."""
    return similar_fingerprints(read_table(spark, folder, "documents"), words=3)
