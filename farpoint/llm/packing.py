"""Pack tokenised documents into as few fixed-length sequences as possible.

How well lengths pack depends only on how many pieces have each length, a table of at most
``capacity`` rows.  The plan is made from that table and lists patterns of lengths with
the number of sequences that follow them, so it stays equally small for any number of
documents.  Spark counts the lengths, and numbers the pieces of each length to deal them
to the places that the plan has for them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.common import slices, stored, tokenizer_file
from farpoint.llm.encoding import WordEncoder
from farpoint.session import read_table


@dataclass
class Pattern:
    """``copies`` sequences that hold pieces of these lengths, with ``room`` tokens left in each."""

    copies: int
    room: int
    lengths: list[int] = field(default_factory=list)


def reduce_dominated(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sequences that some best packing contains, and take their pieces out of ``counts``.

    Take a piece ``a`` and the longest other piece ``b`` that fits beside it.  The pair is as
    good as any other filling of that sequence if whatever else fits beside ``a`` also fits
    in the place of ``b``: when the pair fills the sequence, when no two other pieces fit
    beside ``a``, or when no three do and no fitting pair is longer than ``b``.  Piece ``a``
    stays alone if nothing fits beside it.
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        for a in sorted(counts, reverse=True):
            while counts.get(a):
                counts[a] -= 1
                others = sorted(length for length, n in counts.items() if n)
                smallest = [length for length in others[:3] for _ in range(min(3, counts[length]))][:3]
                counts[a] += 1
                free = capacity - a
                at = int(np.searchsorted(others, free, "right"))
                if at == 0:
                    fixed.append(Pattern(counts.pop(a), free, [a]))
                    changed = True
                    break
                b = others[at - 1]
                alone = b == free or sum(smallest[:2]) > free or len(smallest) < 2
                if not alone and (sum(smallest) > free or len(smallest) < 3):
                    alone = _longest_pair(others, counts, a, free) <= b
                if not alone:
                    break
                # The reasons hold for as long as pieces of both lengths are left.
                n = counts[a] // 2 if a == b else min(counts[a], counts[b])
                fixed.append(Pattern(n, free - b, [a, b]))
                counts[a] -= n
                counts[b] -= n
                changed = True
            if counts.get(a) == 0:
                del counts[a]
    for length in [length for length, n in counts.items() if not n]:
        del counts[length]
    return fixed


def _longest_pair(others: list[int], counts: dict[int, int], a: int, free: int) -> int:
    """The greatest sum within ``free`` of two pieces besides one of length ``a``."""
    best, low, high = 0, 0, len(others) - 1
    while low <= high:
        total = others[low] + others[high]
        if total > free:
            high -= 1
        elif low == high and counts[others[low]] - (others[low] == a) < 2:
            break
        else:
            best = max(best, total)
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece, longest first, goes to the fullest sequence with room for it."""
    by_room: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, found in by_room.items() if r >= length and found), default=None)
            if room is None:
                most = capacity // length
                full, rest = divmod(left, most)
                for copies, times in ((full, most), (1, rest)):
                    if copies and times:
                        new = Pattern(copies, capacity - times * length, [length] * times)
                        by_room.setdefault(new.room, []).append(new)
                break
            target = by_room[room].pop()
            if target.copies > left:
                by_room[room].append(Pattern(target.copies - left, room, target.lengths))
            n = min(left, target.copies)
            by_room.setdefault(room - length, []).append(Pattern(n, room - length, [*target.lengths, length]))
            left -= n
    return [p for found in by_room.values() for p in found]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """The patterns of all sequences for so many pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    return [*reduce_dominated(left, capacity), *best_fit(left, capacity)]


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece, first sequence, offset) in the order in which its pieces are dealt."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    dealt: dict[int, int] = {}
    first = 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            places.setdefault(length, []).append((dealt.get(length, 0), first, offset))
            dealt[length] = dealt.get(length, 0) + pattern.copies
            offset += length
        first += pattern.copies
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut ``doc_id, text`` rows into pieces of at most ``capacity`` tokens and pack them.

    A document's ids end with ``end_id``; a NULL text has that id alone.  Only documents
    longer than a sequence are cut.  Every row counts as a document of its own, also with a
    repeated or NULL id.  Returns ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` per piece; sequences have no gaps between pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = WordEncoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, bounds = encode(batch.column("text"))
            data = memoryview(np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes())
            totals = np.diff(bounds) + 1
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, totals[doc] - start)
            begin = (bounds[:-1] + np.arange(len(batch)))[doc] + start
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(doc), np.int64)
            number[order] = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
            seen += sizes
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(sums, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(number),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"), "pieces")
    each = pieces.groupBy("length", "task").count()
    lengths = {r["length"]: r["n"] for r in each.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan(lengths, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.join(each.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"]).withColumn(
        "number", F.col("number") + F.col("before")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                found = places[int(length[rows[0]])]
                at = np.searchsorted(found[:, 0], number[rows], "right") - 1
                sequence[rows] = found[at, 1] + number[rows] - found[at, 0]
                offset[rows] = found[at, 2]
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens."""
    return pack_sequences(read_table(spark, folder, "documents"), tokenizer_file(), end_id=0)
