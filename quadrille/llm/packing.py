"""Packs tokenized documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each task keeps a bounded number of bins (context windows) open. Each piece goes into the bin with the tightest
fit. If it fits none, the fullest bin is emitted and a new one is opened. Only the tokens in bins still open
at the end are shuffled: partial bins from neighbouring tasks are merged into full ones.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from quadrille.llm.frames import releasing_memory
from quadrille.llm.tokens import ID_TYPE, Encoder
from quadrille.session import broadcast_model
from quadrille.sources.storage import materialize

TASKS_PER_MERGE = 5
_TASK_SHIFT = 32
_PIECES_PER_BATCH = 500
_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INT_COLUMNS),
        ("ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class _Bin:
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    is_leftover: bool = False

    def fill_from(self, piece: _Piece) -> _Piece:
        """Add as much of the piece as fits, and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``length``.

    A document is split only if it is longer than a sequence, if a bin would otherwise be emitted with a padding
    fraction above ``max_padding``, or when partial bins are merged. ``vocabulary_file`` is a local file.

    Returns one row per piece: the integer ``key``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` (in the sequence) and ``ids``
    (little-endian unsigned 32-bit). Every row is packed, including those with null or duplicate keys. Null or empty
    text yields only ``end_id``. Other columns are ignored. Which pieces share a sequence depends on the input's
    partitioning, so the result is materialized to shared storage before it is read. Ties between equally full
    bins are broken in FIFO order. Empty input returns no rows.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("packing needs a positive length and at least one open window")
    # Workers reuse a broadcast variable across tasks, which preserves the encoder's word cache.
    encoder = broadcast_model(Encoder(Tokenizer.from_file(vocabulary_file)))
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    schema = from_arrow_schema(_PIECE_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for doc_id, encoded in zip(
                batch[0].to_pylist(), encoder.value.encode(batch[1]), strict=True
            ):
                ids = np.frombuffer(encoded + eos_bytes, ID_TYPE)
                yield _Piece(doc_id, 0, len(ids), ids)

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _pack_best_fit(
            tokenize(batches), length, open_windows, int(max_padding * length)
        )
        return _bins_to_batches(
            enumerate(bins, TaskContext.get().partitionId() << _TASK_SHIFT)
        )

    def merge_group(leftover_pieces: pa.Table) -> pa.Table:
        bins = _pieces_to_bins(leftover_pieces, length)
        return pa.Table.from_batches(
            _bins_to_batches(zip(bins, _merge_partial_bins(bins.values()))),
            _PIECE_SCHEMA,
        )

    packed = materialize(
        docs.select(col(key).cast("long"), col(text).cast("string")).mapInArrow(
            pack_partition, schema
        )
    )
    group_key = expr(f"sequence_id div {TASKS_PER_MERGE << _TASK_SHIFT}")
    merged = (
        packed.where("is_leftover").groupBy(group_key).applyInArrow(merge_group, schema)
    )
    return (
        packed.where("NOT is_leftover")
        .union(merged)
        .drop("is_leftover")
        .withColumnRenamed("doc_id", key)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with unpadded ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _pack_best_fit(
    documents: Iterable[_Piece], length: int, open_windows: int, max_room: int
) -> Iterator[_Bin]:
    by_free_space = attrgetter("room")
    open_bins: list[_Bin] = []
    for piece in documents:
        while len(piece.ids):
            index = bisect_left(open_bins, len(piece.ids), key=by_free_space)
            if index < len(open_bins):
                current_bin = open_bins.pop(index)
            elif len(piece.ids) >= length or len(open_bins) < open_windows:
                current_bin = _Bin(length)
            elif open_bins[0].room > max_room:
                current_bin = open_bins.pop(0)
            else:
                yield open_bins.pop(0)
                current_bin = _Bin(length)
            piece = current_bin.fill_from(piece)
            if current_bin.room:
                insort(open_bins, current_bin, key=by_free_space)
            else:
                yield current_bin
    for current_bin in open_bins:
        current_bin.is_leftover = True
        yield current_bin


def _merge_partial_bins(partial_bins: Iterable[_Bin]) -> Iterator[_Bin]:
    """Fill the fullest bins from the emptiest, leaving at most one partially filled."""
    bins = deque(sorted(partial_bins, key=attrgetter("room")))
    while bins:
        fullest = bins.popleft()
        while fullest.room and bins:
            emptiest = bins[-1]
            piece = emptiest.pieces.pop()
            emptiest.room += len(piece.ids)
            if len((remainder := fullest.fill_from(piece)).ids):
                emptiest.fill_from(remainder)
            elif not emptiest.pieces:
                bins.pop()
        yield fullest


def _bins_to_batches(
    numbered_bins: Iterable[tuple[int, _Bin]],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, current_bin in numbered_bins:
            offset = 0
            for doc_id, start, doc_tokens, ids in current_bin.pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes(), current_bin.is_leftover
                offset += len(ids)

    return (
        pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
        for rows in batched(iter_rows(), _PIECES_PER_BATCH)
    )


def _pieces_to_bins(pieces: pa.Table, length: int) -> dict[int, _Bin]:
    bins = {}
    rows = sorted(pieces.to_pylist(), key=itemgetter("sequence_id", "offset"))
    for sequence_id, sequence_rows in groupby(rows, itemgetter("sequence_id")):
        bins[sequence_id] = current_bin = _Bin(length)
        for row in sequence_rows:
            current_bin.fill_from(
                _Piece(
                    row["doc_id"],
                    row["start"],
                    row["doc_tokens"],
                    np.frombuffer(row["ids"], ID_TYPE),
                )
            )
    return bins
