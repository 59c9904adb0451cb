"""Packing documents into sequences of fixed capacity for training.

How full sequences get depends on lengths alone, so the packing is worked out on
the number of pieces of each length: at most ``capacity`` numbers, however many
documents there are. Pieces above a third of the capacity go at most two to a
sequence; a greedy matching pairs each with the longest that still fits. Shorter
pieces then go, longest first, where they leave the least room. Executors number
the pieces of each length and look up where that number goes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.batches import fresh, slices
from gridweather.llm.tokens import encode_texts
from gridweather.session import scratch_dir


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` (exclusive) of one length: ``each`` to a sequence from ``sequence`` on, at ``place`` there."""

    length: int
    first: int
    last: int
    each: int
    sequence: int
    place: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go; ``counts`` has the number of pieces by length, from 1 to ``capacity``."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    rooms: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]  # by room left: how many sequences, with which pieces

    third = capacity // 3
    for long in range(capacity, third, -1):
        partner = min(long, capacity - long)
        while left[long]:
            while partner > third and left[partner] < 1 + (partner == long):
                partner -= 1
            if partner <= third:
                rooms[capacity - long].append((left[long], [(long, 1)]))
                left[long] = 0
            elif partner == long:
                rooms[capacity - 2 * long].append((left[long] // 2, [(long, 2)]))
                left[long] %= 2
            else:
                n = min(left[long], left[partner])
                rooms[capacity - long - partner].append((n, [(long, 1), (partner, 1)]))
                left[long] -= n
                left[partner] -= n

    for short in range(third, 0, -1):
        room = short
        while left[short]:
            while room < capacity and not rooms[room]:
                room += 1
            n, pieces = rooms[room].pop() if rooms[room] else (left[short], [])
            each = min(room // short, left[short])
            filled = min(n, left[short] // each)
            if pieces and filled < n:
                rooms[room].append((n - filled, pieces))
            rooms[room - each * short].append((filled, [*pieces, (short, each)]))
            left[short] -= filled * each

    used, sequence, runs = [0] * (capacity + 1), 0, []
    for n, pieces in (group for room in rooms for group in room):
        place = 0
        for length, each in pieces:
            runs.append(Run(length, used[length], used[length] + n * each, each, sequence, place))
            used[length] += n * each
            place += length * each
        sequence += n
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids) for each row of ``docs`` (doc_id, text).

    ids are little-endian unsigned 32-bit numbers: the text's tokens, then
    ``end_id``. More than ``capacity`` are cut into pieces of that length, of
    which the first may be shorter. A null text is an empty one, just ``end_id``.
    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 6_000_000):
            flat, at = encode_texts(batch.column("text"), tokenizer)
            row, piece, start, length, ids = [], [], [], [], []
            for k in range(batch.num_rows):
                own = np.append(flat[at[k] : at[k + 1]], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    row.append(k), piece.append(n), start.append(a), length.append(b - a), ids.append(own[a:b].tobytes())
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset; each has a length from 1 to ``capacity``.

    The pieces are first written to the shared work folder, so that every
    length is counted, and every piece numbered, over the same rows. They stay
    there as long as the result is in use. The columns sequence_id and offset
    are replaced if ``pieces`` has them.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    row, part, number, before = (fresh(pieces, x) for x in ("row", "part", "number", "before"))
    folder = scratch_dir(spark, "packing")
    pieces.select(*columns, F.monotonically_increasing_id().alias(row)).write.parquet(folder)
    written = spark.read.parquet(folder).withColumn(part, F.shiftright(row, 33))

    # a length that many pieces share is numbered within each part that was written, then across parts
    sizes = written.groupBy("length", part).count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)
    so_far = F.sum("count").over(Window.partitionBy("length").orderBy(part)) - F.col("count")
    numbered = (
        written.withColumn(number, F.row_number().over(Window.partitionBy("length", part).orderBy(row)) - 1)
        .join(sizes.select("length", part, so_far.alias(before)), ["length", part])
        .withColumn(number, F.col(number) + F.col(before))
    )
    to = spark.createDataFrame(runs or [Run(0, 0, 0, 1, 0, 0)], "run_length long, first long, last long, each long, sequence long, place long").select(F.struct("*").alias(before))
    at = lambda name: F.col(f"{before}.{name}")
    here = (F.col("length") == at("run_length")) & (F.col(number) >= at("first")) & (F.col(number) < at("last"))
    nth = F.col(number) - at("first")
    return numbered.drop(before).join(F.broadcast(to), here).select(
        *columns, (at("sequence") + F.floor(nth / at("each"))).alias("sequence_id"), (at("place") + nth % at("each") * F.col("length")).alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset): all tokens of ``docs``, packed."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")), capacity)
