"""Pack tokenized documents into fixed-length sequences using online, bounded-space bin packing.

Each task keeps a bounded number of bins open. A piece goes into the best-fitting bin, and if none fits,
the fullest bin is emitted. Only bins still open at the end of a task are shuffled. They are repacked in
a tree reduction, merging a group of tasks at a time until a single task remains.
"""

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, count, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.functions.scalars import column
from tablewright.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    to_record_batch,
    slices,
    sanitize_text,
)
from tablewright.llm.memory import lean_worker
from tablewright.llm.scratch import ScratchTable, small_batches
from tablewright.llm.tokenizer import (
    ChunkConverter,
    infer_plain_word_rules,
    read_tokenizer,
)
from tablewright.llm.words import Texts

ID_TYPE = np.dtype("<u4")
# Number of tasks whose open bins are repacked by a single merge task.
MERGE_FAN_IN = 64
# Sequence id layout, from high to low bits: merge level, task id, serial number.
LEVEL_SHIFT, TASK_SHIFT = 58, 30
PLACEMENT_SCHEMA = """
    id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    token_ids binary, task int
"""


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int) -> "Piece":
        """Return a slice of this piece, copying the ids so an open bin does not keep a whole batch in memory."""
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:end].copy()
        )


@dataclass
class SequenceBin:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.room -= len(piece.ids)


@dataclass
class BestFitPacker:
    """A best-fit bin packer with at most ``max_open`` open bins, sorted from fullest to emptiest."""

    capacity: int
    max_open: int
    max_padding: int
    open: list[SequenceBin] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[SequenceBin]:
        """Pack the pieces, splitting any longer than ``capacity``, and yield bins as they close."""
        for piece in pieces:
            for start in range(0, len(piece.ids), self.capacity):
                yield from self._place(piece.part(start, start + self.capacity))

    def finish(self) -> Iterator[SequenceBin]:
        """Flush all open bins, repacking underfilled ones so that at most one exceeds ``max_padding``."""
        bins, self.open = self.open, []
        final_packer = BestFitPacker(self.capacity, 1, self.max_padding)
        for seq_bin in bins:
            yield from (
                [seq_bin]
                if seq_bin.room <= self.max_padding
                else final_packer.pack(seq_bin.pieces)
            )
        yield from final_packer.open

    def _place(self, piece: Piece) -> Iterator[SequenceBin]:
        size = len(piece.ids)
        best_fit_index = bisect_left(self.open, size, key=attrgetter("room"))
        seq_bin = (
            self.open.pop(best_fit_index)
            if best_fit_index < len(self.open)
            else SequenceBin(self.capacity)
        )
        if len(self.open) == self.max_open and size < self.capacity:
            fullest_bin = self.open.pop(0)
            if fullest_bin.room > self.max_padding:
                head = piece.part(0, fullest_bin.room)
                piece = piece.part(fullest_bin.room, size)
                fullest_bin.add(head)
            yield fullest_bin
        seq_bin.add(piece)
        if seq_bin.room:
            insort(self.open, seq_bin, key=attrgetter("room"))
        else:
            yield seq_bin


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the integer id, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0) and ``token_ids`` (little-endian unsigned
    32-bit integers). Sequence ids are unique but not consecutive, and the layout depends on the order in
    which tasks read the rows. A document is split only if it exceeds ``capacity``, or to fill a bin that
    would otherwise close with more than ``max_padding`` unused slots. At most one sequence exceeds that limit.

    A null or empty text produces only ``end_id``. Every row is a document, even if its id is null or duplicated.
    Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    tokenizer = read_tokenizer(tokenizer_path)
    schema = arrow_schema(PLACEMENT_SCHEMA)

    def pack_pieces(
        pieces: Iterable[Piece], level: int, task_id: int, is_last: bool
    ) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        sequence_ids = count(level << LEVEL_SHIFT | task_id << TASK_SHIFT)
        yield from _to_record_batches(
            zip(packer.pack(pieces), sequence_ids), capacity, task_id, schema
        )
        remaining_bins = (
            zip(packer.finish(), sequence_ids)
            if is_last
            else ((seq_bin, None) for seq_bin in packer.open)
        )
        yield from _to_record_batches(remaining_bins, capacity, task_id, schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            yield from pack_pieces(
                _tokenize_documents(batches, tokenizer, end_id),
                0,
                TaskContext.get().partitionId(),
                is_last=False,
            )

    def merge_open_bins(unassigned: DataFrame, level: int, is_last: bool) -> DataFrame:
        def repack_group(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                pack_pieces(
                    _iter_longest_first(rows), level, rows["task"][0].as_py(), is_last
                ),
                schema,
            )

        merge_task_id = F.floor(F.col("task") / MERGE_FAN_IN).cast("int")
        return (
            unassigned.withColumn("task", merge_task_id)
            .groupBy("task")
            .applyInArrow(repack_group, PLACEMENT_SCHEMA)
        )

    texts = docs.select(
        column(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    with small_batches(docs.sparkSession):
        first_pass = ScratchTable(
            texts.mapInArrow(pack_partition, PLACEMENT_SCHEMA),
            "packed",
            last_task=F.max("task"),
        )
    levels = [first_pass.rows]
    max_task_id = first_pass.metrics["last_task"] or 0
    while max_task_id or len(levels) == 1:
        max_task_id //= MERGE_FAN_IN
        merged = merge_open_bins(
            levels[-1].where("sequence_id IS NULL"),
            len(levels),
            is_last=not max_task_id,
        )
        levels.append(ScratchTable(merged, "packed").rows)
    packed = reduce(DataFrame.unionByName, levels).where("sequence_id IS NOT NULL")
    return packed.drop("task").withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``token_ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.concat(
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
        ),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[Piece]:
    to_ids = _make_id_converter(tokenizer)
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        for row_slice in slices(batch["text"]):
            encoded = to_ids(Texts.of(batch["text"][row_slice]))
            for doc_id, (start, stop) in zip(
                batch["id"][row_slice].to_pylist(), pairwise(encoded.offsets)
            ):
                token_ids = np.concatenate(
                    [encoded.data[start:stop].view(np.uint32), end_token], dtype=ID_TYPE
                )
                yield Piece(doc_id, 0, len(token_ids), token_ids)
            pa.default_memory_pool().release_unused()


def _make_id_converter(tokenizer: Tokenizer) -> ChunkConverter:
    """Build a token id converter. Plain words go directly to the tokenizer's model, saving a third of the time."""
    plain_word_pattern, symbol_table = infer_plain_word_rules(
        tokenizer,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )
    tokenize_word = tokenizer.model.tokenize

    def encode(chunk: str) -> bytes:
        if plain_word_pattern.fullmatch(chunk):
            return array(
                "I",
                [token.id for token in tokenize_word(chunk.translate(symbol_table))],
            ).tobytes()
        return array(
            "I", tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    return ChunkConverter(lambda chunks: [*map(encode, chunks)])


def _iter_longest_first(rows: pa.Table) -> Iterator[Piece]:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("id", "start", "doc_tokens", "token_ids")),
    ]
    for row in rows.sort_by(sort_keys).to_pylist():
        yield Piece(
            row["id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["token_ids"], ID_TYPE),
        )


def _to_record_batches(
    bins: Iterable[tuple[SequenceBin, int | None]],
    capacity: int,
    task_id: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Convert (bin, sequence id) pairs to size-bounded record batches. Open bins have a null sequence id."""
    for batch in batched(bins, max(1, SLICE_BYTES // (capacity * ID_TYPE.itemsize))):
        rows = []
        for seq_bin, sequence_id in batch:
            offset = 0
            for piece in seq_bin.pieces:
                size = len(piece.ids)
                token_ids = piece.ids.tobytes()
                rows.append(
                    (
                        piece.doc_id,
                        piece.start,
                        size,
                        piece.doc_tokens,
                        sequence_id,
                        offset,
                        token_ids,
                        task_id,
                    )
                )
                offset += size
        yield to_record_batch(dict(zip(schema.names, map(list, zip(*rows)))), schema)
