"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence, and the pieces are packed by
minimum bin slack: each sequence takes the longest piece left and the set of further
pieces that fills the rest best, found by subset-sum dynamic programming over the lengths
still available. Only lengths matter, so a combination is repeated for as long as its
lengths last, and a lot of pieces needs a few thousand searches whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.tokens import encoder
from stratocast.plans.workspace import materialize

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Pieces packed together in one task. A lot wastes at most about one sequence.
LOT_PIECES = 100_000
# Token bytes a task sends on at once.
BATCH_BYTES = 16_000_000
# Bytes of consecutive pieces packed together where they lie.
LOT_BYTES = 64_000_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_bytes: int = 4,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document's ids, closed by ``end_id``.

    Columns: the id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``tokens`` (little-endian unsigned ids of ``id_bytes`` each: 4, or 2 for vocabularies of
    up to 65,536 ids). Only documents longer than
    ``capacity`` are cut. A missing or empty text gives one piece holding ``end_id``;
    repeated rows give repeated pieces; other columns are not read."""
    rows, columns = _texts(docs, id_col, text_col)
    return rows.mapInArrow(_cutter(tokenizer, capacity, end_id, id_bytes, id_col), columns)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The ids and texts that are cut into pieces, and the columns of the pieces."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text_"))
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows, f"`{id_col}` {id_type}, piece int, start long, length long, tokens binary"


def _cutter(tokenizer: str, capacity: int, end_id: int, id_bytes: int, id_col: str) -> Batches:
    """Cuts batches of ids and texts into pieces."""
    end = int(end_id).to_bytes(4, "little")
    step = 4 * capacity

    def narrow(tokens: bytes) -> bytes:
        return tokens if id_bytes == 4 else np.frombuffer(tokens, "<u4").astype(f"<u{id_bytes}").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode

        def packed(ids, kind, rows_out):
            number, start, tokens = zip(*rows_out)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(map(narrow, tokens), pa.binary())],
                [id_col, "piece", "start", "length", "tokens"])

        for batch in batches:
            ids, out, size = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                tokens = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(tokens), step)):
                    ids.append(key.as_py())
                    out.append((k, at // 4, tokens[at:at + step]))
                size += len(tokens)
                if size > BATCH_BYTES:
                    yield packed(ids, batch.schema.types[0], out)
                    ids, out, size = [], [], 0
            if out:
                yield packed(ids, batch.schema.types[0], out)

    return cut


def fullest(lengths: np.ndarray, capacity: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Combinations that fill sequences of ``capacity``, as ``([(length, pieces), ...],
    repeats)``. ``lengths[n]`` is the number of pieces of length ``n``.

    ``reach`` is a bit set of the sums that the lengths tried so far can make; ``tried``
    remembers it before each step, which gives the combination back."""
    left = lengths.tolist()
    open_lengths = [n for n in range(min(capacity, len(left) - 1), 0, -1) if left[n]]
    while open_lengths:
        top = open_lengths[0]
        left[top] -= 1
        room = capacity - top
        keep, reach, tried = (1 << (room + 1)) - 1, 1, []
        for n in open_lengths:
            if n > room:
                continue
            spare, take = min(left[n], room // n), 1
            while spare > 0:
                take = min(take, spare)
                tried.append((n, take, reach))
                reach |= (reach << (n * take)) & keep
                spare -= take
                take *= 2
            if reach >> room & 1:
                break
        total = reach.bit_length() - 1
        chosen = {top: 1}
        for n, take, before in reversed(tried):
            if not before >> total & 1:
                chosen[n] = chosen.get(n, 0) + take
                total -= n * take
        left[top] += 1
        repeats = min(left[n] // k for n, k in chosen.items())
        for n, k in chosen.items():
            left[n] -= k * repeats
        yield list(chosen.items()), repeats
        open_lengths = [n for n in open_lengths if left[n]]


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given the pieces' lengths."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    used = np.concatenate([[0], np.cumsum(counts)[:-1]])  # next unused piece of each length
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    first = 0
    for chosen, repeats in fullest(counts, capacity):
        at = 0
        for n, k in chosen:
            rows = order[used[n]:used[n] + k * repeats]
            used[n] += k * repeats
            number = np.arange(k * repeats)
            sequence[rows] = first + number // k
            offset[rows] = at + number % k * n
            at += n * k
        first += repeats
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", lot_pieces: int = LOT_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its gapless ``offset`` there.

    Every length must lie between 1 and ``capacity``. The pieces are written once to the
    shared work folder, then packed in lots of about ``lot_pieces``, dealt evenly whatever
    their keys. A lot is held in memory: choose smaller ones where the pieces carry tokens. Columns named ``sequence_id`` or ``offset`` are replaced."""
    pieces = pieces.drop("sequence_id", "offset")
    table = materialize(pieces.withColumn("lot_", F.monotonically_increasing_id()), "pieces")
    lots = max(1, math.ceil(table.count() / lot_pieces))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def fill(lot: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(lot[length_col].to_numpy(np.int64), capacity)
        number = int(lot["lot_"].iloc[0])
        return lot.drop(columns="lot_").assign(sequence_id=(number << 40) + sequence, offset=offset)

    return (table.withColumn("lot_", F.pmod("lot_", F.lit(lots)))
            .groupBy("lot_").applyInPandas(fill, f"{columns}, sequence_id long, offset long"))


def pack_in_place(pieces: DataFrame, capacity: int, length_col: str = "length",
                  lot_bytes: int = LOT_BYTES) -> DataFrame:
    """Like ``pack``, for pieces that carry their tokens: consecutive pieces of a partition are
    packed together, so that nothing is stored or shuffled and sequences follow the order of
    the corpus. Each lot and each partition wastes at most about one sequence."""
    pieces = pieces.drop("sequence_id", "offset")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(_filler(capacity, length_col, lot_bytes), f"{columns}, sequence_id long, offset long")


def _filler(capacity: int, length_col: str, lot_bytes: int) -> Batches:
    """Packs the pieces of consecutive batches."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        lot, size = [], 0

        def placed() -> list[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(lot)
            sequence, offset = place(table[length_col].to_numpy(), capacity)
            table = (table.append_column("sequence_id", pa.array(first + sequence))
                     .append_column("offset", pa.array(offset)))
            first += int(sequence.max()) + 1
            return table.to_batches()

        for batch in batches:
            if batch.num_rows:
                lot.append(batch)
                size += batch.nbytes
            if size >= lot_bytes:
                yield from placed()
                lot, size = [], 0
        if lot:
            yield from placed()

    return fill


def pack_texts_in_place(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_bytes: int = 4,
                        id_col: str = "doc_id", text_col: str = "text", lot_bytes: int = LOT_BYTES) -> DataFrame:
    """``pack_in_place`` of the documents' ``token_pieces``, both in the same Python worker. One after
    the other they take two workers a task, which stay in memory for the stages that follow."""
    rows, columns = _texts(docs, id_col, text_col)
    cut, fill = _cutter(tokenizer, capacity, end_id, id_bytes, id_col), _filler(capacity, "length", lot_bytes)
    return rows.mapInArrow(lambda batches: fill(cut(batches)), f"{columns}, sequence_id long, offset long")


def sequences(packed: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and the joined token bytes of its
    pieces, in order. A sequence is never longer than the capacity it was packed for."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex(tokens_col).alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), ""))
    return packed.groupBy("sequence_id").agg(joined.alias("tokens"))
