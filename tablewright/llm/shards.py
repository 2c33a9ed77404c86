"""Sharded numeric tables that Spark stores and shuffles as compressed blocks instead of individual rows.

A corpus has about as many distinct n-grams as words. As Spark rows they would make every shuffle several
times the size of the corpus, whereas a sorted block needs only a few bytes per n-gram.

A decompressed shard is many times larger than its blocks. Tasks therefore decompress only the columns they
need, process rows in batches, and yield each block to Spark as soon as it is serialised.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablewright.llm.batches import Columns, arrow_schema, to_record_batch
from tablewright.llm.memory import lean_worker
from tablewright.llm.scratch import ScratchTable
from tablewright.llm.words import combine, distinct, run_offsets

BLOCK_SCHEMA = "shard bigint, name string, block binary"
# Maximum destinations per source shard. Beyond this, rows are shuffled in several stages to keep blocks large.
MAX_FAN_OUT = 256
# Sorted or nearly sorted columns, which are delta-encoded. All other columns are dictionary-encoded.
SORTED_COLUMNS = {"key", "place"}
STORE_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
# Approximate row count of temporary arrays, regardless of shard size.
SLICE_ROWS = 2**16
# Maximum linear probes from the start of a key's bucket before falling back to binary search.
MAX_PROBE_STEPS = 6


class CompressedTable:
    """One shard of a table. The rows stay compressed in memory and are decompressed on every read."""

    def __init__(self, blocks: Iterable[pa.Buffer]):
        self._files = [pq.ParquetFile(block) for block in blocks]
        self.schema: pa.Schema = self._files[0].schema_arrow

    def __len__(self) -> int:
        return sum(file.metadata.num_rows for file in self._files)

    def __getitem__(self, column: str) -> np.ndarray:
        """Read an entire numeric column."""
        values = np.empty(len(self), self.schema.field(column).type.to_pandas_dtype())
        _concat_into(values, (chunk for [chunk] in self.slices(column)))
        return values

    def slices(self, *columns: str) -> Iterator[list[np.ndarray]]:
        """Yield numeric columns as NumPy arrays, one batch of rows at a time."""
        for batch in self.batches(*columns):
            yield [batch[column].to_numpy() for column in columns]

    def batches(self, *columns: str) -> Iterator[pa.RecordBatch]:
        """Yield columns of any type as Arrow record batches."""
        for file in self._files:
            yield from file.iter_batches(SLICE_ROWS, columns=columns, use_threads=False)


# The tables of one shard, by name. Tables with no rows in that shard are omitted.
Tables = dict[str, CompressedTable]


@dataclass(frozen=True)
class Sharded:
    """Named tables, partitioned into ``count`` shards that each fit in one task.

    ``gathered`` means that every shard is a single block, so it can be read without a shuffle.
    """

    blocks: DataFrame
    count: int
    gathered: bool = False
    storage: tuple[ScratchTable, ...] = ()

    def __add__(self, other: "Sharded") -> "Sharded":
        return Sharded(
            self.blocks.union(other.blocks),
            self.count,
            storage=self.storage + other.storage,
        )

    def rows(
        self, work: Callable[[int, Tables], Iterable[Columns]], schema: str
    ) -> DataFrame:
        """Apply ``work`` to each shard and return a regular DataFrame. Workers stream the output batch by batch."""
        output_schema = arrow_schema(schema)

        def process_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with lean_worker():
                yield from (
                    to_record_batch(output, output_schema)
                    for output in work(*_blocks_to_tables(blocks))
                )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from process_shard(iter([batch.slice(row, 1)]))

        if self.gathered:
            return self.blocks.mapInArrow(process_partition, schema)
        return self.blocks.groupBy("shard").applyInArrow(process_shard, schema)

    def map(self, name: str, work: Callable[[Tables], Columns]) -> "Sharded":
        """Apply ``work`` to each shard and return a table with the same partitioning."""

        def transform_shard(shard: int, tables: Tables) -> list[Columns]:
            output = work(tables)
            tables.clear()
            return [serialize_shard(shard, {name: output})]

        return Sharded(
            self.rows(transform_shard, BLOCK_SCHEMA), self.count, gathered=True
        )

    def send(
        self, name: str, work: Callable[[int, Tables], Columns | None], count: int
    ) -> "Sharded":
        """Shuffle the output of ``work`` into ``count`` shards. Its ``to`` column gives each row's target shard."""
        current = self
        n_groups = 1
        max_shards = max(self.count, count)
        while (n_groups := n_groups * MAX_FAN_OUT) < count:
            route = partial(
                _route_to_relays, name, work, n_groups, -(-max_shards // n_groups)
            )
            current = Sharded(current.rows(route, BLOCK_SCHEMA), max_shards)
            work = partial(_forward_table, name)
        return Sharded(
            current.rows(partial(_route_to_shards, name, work), BLOCK_SCHEMA), count
        )

    def stored(self) -> "Sharded":
        """Materialise the tables in shared storage and return the stored copy."""
        table = ScratchTable(self.blocks, "shards", STORE_OPTIONS)
        return Sharded(table.rows, self.count, self.gathered, (table,))

    def discard(self) -> None:
        """Delete the scratch tables written by ``stored``."""
        for table in self.storage:
            table.discard()


def get_shard_ids(keys: np.ndarray, count: int) -> np.ndarray:
    """Return the shard id of each 64-bit hash. Range partitioning keeps sorted keys sorted and close together."""
    shards = np.empty(len(keys), dtype=np.int32)
    for rows in _row_slices(len(keys)):
        shards[rows] = (keys[rows] >> 32) * np.uint64(count) >> 32
    return shards


def distinct_keys(chunks: Iterable[np.ndarray], max_rows: int) -> np.ndarray:
    """Return the sorted distinct keys of ``chunks``, which must have at most ``max_rows`` rows in total.

    The keys are concatenated, sorted and deduplicated in place in a single array.
    """
    keys = np.empty(max_rows, dtype=np.uint64)
    n_keys = _concat_into(keys, map(distinct, chunks))
    keys[:n_keys].sort()
    is_first = np.append(True, keys[1:n_keys] != keys[:n_keys][:-1])
    n_keys = _concat_into(
        keys, (keys[rows][is_first[rows]] for rows in _row_slices(n_keys))
    )
    keys.resize(n_keys, refcheck=False)
    return keys


class SortedKeyIndex:
    """An index of positions in a sorted array of distinct hashes. Every key looked up must be in the array.

    Hashes are uniformly distributed, so a key is within a few probes of the first one with the same leading bits.
    """

    def __init__(self, sorted_keys: np.ndarray):
        self._rising = sorted_keys
        self._shift = max(
            int(sorted_keys[-1] - sorted_keys[0]).bit_length()
            - len(sorted_keys).bit_length(),
            0,
        )
        self._starts = np.zeros(
            self._ranges(sorted_keys[-1:]).item() + 1, dtype=np.int32
        )
        for rows in reversed(list(_row_slices(len(sorted_keys)))):
            buckets = self._ranges(sorted_keys[rows])
            bucket_starts = run_offsets(buckets)[:-1]
            self._starts[buckets[bucket_starts]] = rows.start + bucket_starts

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key. Keys may be unsorted and contain duplicates."""
        positions = self._starts.take(self._ranges(keys)).astype(np.intp)
        unresolved = np.flatnonzero(self._rising.take(positions) != keys)
        for _ in range(MAX_PROBE_STEPS):
            positions[unresolved] += 1
            unresolved = unresolved.compress(
                self._rising.take(positions[unresolved]) != keys[unresolved]
            )
        positions[unresolved] = np.searchsorted(self._rising, keys[unresolved])
        return positions

    def _ranges(self, keys: np.ndarray) -> np.ndarray:
        return ((keys - self._rising[0]) >> self._shift).view(np.int64)


def lookup_join(
    table: Sharded,
    defaults: Mapping[str, float],
    probe_side: Sharded,
    get_keys: Callable[[Tables], np.ndarray],
    name: str,
) -> Sharded:
    """Look up the join keys of each ``probe_side`` shard in ``table``.

    ``get_keys`` returns a shard's join keys, as produced by ``distinct_keys``. ``table`` must be partitioned
    by ``get_shard_ids`` on its sorted ``key`` column, and unmatched keys get the ``defaults``.
    A shard requests each key once, however often it occurs there, so hot keys cause no skew.
    """
    n_shards = table.count

    def build_requests(shard: int, tables: Tables) -> Columns:
        keys = get_keys(tables)
        positions = np.arange(len(keys), dtype=np.int32)
        source_shards = np.broadcast_to(np.int64(shard), len(keys))
        return {
            "key": keys,
            "place": positions,
            "asker": source_shards,
            "to": get_shard_ids(keys, n_shards),
        }

    def build_responses(_: int, tables: Tables) -> Columns | None:
        if (requests := tables.pop("questions", None)) is None:
            return None
        values = _lookup_values(requests, tables.values(), defaults)
        return values | {"place": requests["place"], "to": requests["asker"]}

    return (
        (probe_side.send("questions", build_requests, n_shards) + table)
        .send(name, build_responses, probe_side.count)
        .stored()
    )


class LookupResult:
    """The values that ``lookup_join`` returned for one shard, indexed by its requested keys."""

    def __init__(self, requested_keys: np.ndarray, responses: CompressedTable):
        self._places = SortedKeyIndex(requested_keys)
        self._values = {}
        for field in responses.schema:
            if field.name != "place":
                values = self._values[field.name] = np.empty(
                    len(requested_keys), field.type.to_pandas_dtype()
                )
                for positions, chunk in responses.slices("place", field.name):
                    values[positions] = chunk

    def of(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Return ``columns`` for a subset of the requested keys. Keys may be unsorted and contain duplicates."""
        positions = self._places.of(keys)
        return [self._values[column][positions] for column in columns]


def serialize_shard(shard: int, tables: Mapping[str, Columns]) -> Columns:
    """Serialise a shard into one block per named table.

    NumPy and Arrow cannot reuse each other's freed memory, so it is released before and after serialising.
    """
    with lean_worker():
        return _tables_to_blocks(shard, tables)


def _tables_to_blocks(shard: int, tables: Mapping[str, Columns]) -> Columns:
    """Convert one shard's named tables to ``BLOCK_SCHEMA`` rows."""
    blocks = [_serialize_table(pa.table(columns)) for columns in tables.values()]
    return {"shard": [shard] * len(tables), "name": list(tables), "block": blocks}


def _blocks_to_tables(batches: Iterable[pa.RecordBatch]) -> tuple[int, Tables]:
    """Return the shard id and tables stored in one shard's ``BLOCK_SCHEMA`` rows."""
    blocks_by_name = {}
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for name, block in zip(batch["name"].to_pylist(), batch["block"]):
            blocks_by_name.setdefault(name, []).append(block.as_buffer())
    return shard, {
        name: CompressedTable(blocks) for name, blocks in blocks_by_name.items()
    }


def _row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, min(start + SLICE_ROWS, n_rows))
        for start in range(0, n_rows, SLICE_ROWS)
    )


def _concat_into(out: np.ndarray, chunks: Iterable[np.ndarray]) -> int:
    """Concatenate ``chunks`` into the start of ``out`` and return the number of elements written."""
    offset = 0
    for chunk in chunks:
        out[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    return offset


def _lookup_values(
    requests: CompressedTable,
    tables: Iterable[CompressedTable],
    defaults: Mapping[str, float],
) -> Columns:
    values = {
        column: np.full(len(requests), default) for column, default in defaults.items()
    }
    for table in tables:
        keys = table["key"]
        table_values = {column: table[column] for column in defaults}
        offset = 0
        for [requested_keys] in requests.slices("key"):
            positions = np.searchsorted(keys, requested_keys)
            matched = np.flatnonzero(
                keys.take(positions, mode="clip") == requested_keys
            )
            for column in defaults:
                values[column][offset + matched] = table_values[column][
                    positions[matched]
                ]
            offset += len(requested_keys)
    return values


def _route_to_shards(
    name: str, work: Callable, shard: int, tables: Tables
) -> Iterator[Columns]:
    if output := work(shard, tables):
        yield from _partition_by_shard(name, output.pop("to"), output)


def _route_to_relays(
    name: str, work: Callable, classes: int, lanes: int, shard: int, tables: Tables
) -> Iterator[Columns]:
    """Route rows to intermediate shards, grouped by target shard modulo ``classes``, with ``lanes`` per group."""
    if output := work(shard, tables):
        salt = combine(np.array([shard]).view(np.uint64), 1) % np.uint64(lanes)
        yield from _partition_by_shard(
            name, output["to"] % classes * lanes + salt.item(), output
        )


def _forward_table(name: str, _: int, tables: Tables) -> Columns:
    return {column: tables[name][column] for column in tables[name].schema.names}


def _partition_by_shard(
    name: str, shards: np.ndarray, columns: Columns
) -> Iterator[Columns]:
    """Partition rows by target shard and yield the serialised blocks one at a time."""
    needs_sort = np.count_nonzero(shards[1:] != shards[:-1]) >= MAX_FAN_OUT
    order = np.argsort(shards, kind="stable") if needs_sort else slice(None)
    for start, end in pairwise(run_offsets(shards[order])):
        rows = order[start:end] if needs_sort else slice(start, end)
        block_columns = {
            column: np.ascontiguousarray(values[rows])
            for column, values in columns.items()
        }
        yield _tables_to_blocks(int(shards[rows][0]), {name: block_columns})


def _serialize_table(table: pa.Table) -> bytes:
    delta_columns = SORTED_COLUMNS.intersection(table.column_names)
    sink = pa.BufferOutputStream(pa.system_memory_pool())
    pq.write_table(
        table,
        sink,
        row_group_size=len(table) + 1,
        compression="zstd",
        use_dictionary=[
            name for name in table.column_names if name not in delta_columns
        ],
        dictionary_pagesize_limit=2**30,
        column_encoding=dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
