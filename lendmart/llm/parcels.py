"""Shuffle narrow integer rows as compressed binary messages.

N-gram processing shuffles about one row per word of the corpus. As Spark rows they would take several times the size of
the text, so each task packs its rows for a shard into a single binary payload, and Spark shuffles those. Within a
task, the rows are held as an ``int64`` matrix of shape ``(num_columns, num_rows)``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.arrays import batch_by_size, hash_columns, run_offsets, sum_by_key
from lendmart.llm.tasks import map_batches

# ``weight`` is the expected lookup volume of a lookup-table message; ``direct`` marks messages that need no relay.
MESSAGE_SCHEMA = "shard bigint, kind int, direct boolean, weight bigint, payload binary"
_MESSAGE_FIELDS = {
    "shard": pa.int64(),
    "kind": pa.int32(),
    "direct": pa.bool_(),
    "weight": pa.int64(),
    "payload": pa.binary(),
}

ROWS_PER_SHARD = 1_500_000
ROWS_PER_SEND = 750_000

# Maximum number of shards a task sends to directly. Beyond that, its messages would hold only a few rows each.
FAN_OUT = 2048

_NARROW_TYPES = ("<u1", "<u2", "<u4")


def pack(columns: np.ndarray) -> bytes:
    """Serialize a matrix using delta encoding for sorted columns, variable-width integers and zstd compression."""
    is_sorted = (columns[:, 1:] >= columns[:, :-1]).all(axis=1)
    values = columns.copy()
    values[is_sorted, 1:] = np.diff(columns[is_sorted])
    values = values.ravel().view(np.uint64)
    parts = [is_sorted.tobytes()]
    for dtype in _NARROW_TYPES:
        sentinel = np.iinfo(dtype).max
        parts.append(np.minimum(values, sentinel).astype(dtype).tobytes())
        values = values[np.flatnonzero(values >= sentinel)]
    body = b"".join([*parts, values.tobytes()])
    return np.array([*columns.shape, len(body)], dtype="<u4").tobytes() + pa.compress(
        body, "zstd", asbytes=True
    )


def deserialize_matrix(payload: bytes) -> np.ndarray:
    """Deserialize a matrix written by ``pack``."""
    num_columns, num_rows, body_size = np.frombuffer(
        payload, dtype="<u4", count=3
    ).tolist()
    body = pa.decompress(memoryview(payload)[12:], body_size, "zstd", asbytes=True)
    values = np.empty(num_columns * num_rows, dtype=np.uint64)
    indices = np.arange(len(values))
    offset = num_columns
    for dtype in (*_NARROW_TYPES, "<u8"):
        values[indices] = part = np.frombuffer(
            body, dtype=dtype, count=len(indices), offset=offset
        )
        indices = indices[np.flatnonzero(part == np.iinfo(dtype).max)]
        offset = offset + part.nbytes
    columns = values.view(np.int64).reshape(num_columns, num_rows)
    is_sorted = np.frombuffer(body, dtype=bool, count=num_columns)
    columns[is_sorted] = np.cumsum(columns[is_sorted], axis=1)
    return columns


def rebatch_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into batches large enough to send efficiently."""
    return map(
        np.hstack,
        batch_by_size(matrices, lambda columns: columns.shape[1], ROWS_PER_SEND),
    )


def _to_record_batch(
    messages: Iterable[tuple[int, int, bool, int, bytes]],
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(messages), pa.struct(_MESSAGE_FIELDS))
    )


def make_message(
    shard: int, kind: int, columns: np.ndarray, weight: int = 0
) -> pa.RecordBatch:
    """Build a direct message from rows that all belong to one shard."""
    return _to_record_batch([(shard, kind, True, weight, pack(columns))])


class Inbox:
    """Single-pass reader for the messages of one ``shard``. Kinds must be read in ascending order."""

    def __init__(self, shard: int, messages: Iterator[dict]):
        self.shard, self._parcels = shard, messages
        self._next = next(messages, None)

    def _opened(self, kind: int) -> Iterator[np.ndarray]:
        while self._next and self._next["kind"] == kind:
            yield deserialize_matrix(self._next["payload"])
            self._next = next(self._parcels, None)

    def stream(self, kind: int) -> Iterator[np.ndarray]:
        """Stream the rows of the given kind in bounded batches."""
        return rebatch_matrices(self._opened(kind))

    def whole(self, kind: int, width: int) -> np.ndarray:
        """Read all rows of the given kind into one matrix. ``width`` is the number of columns per row."""
        return np.hstack([np.empty((width, 0), dtype=np.int64), *self._opened(kind)])

    def summed(self, kind: int, width: int, key_width: int = 1) -> np.ndarray:
        """Aggregate rows of the given kind with ``sum_by_key``, using little more memory than the result."""
        sums = np.empty((width, 0), dtype=np.int64)
        for columns in self.stream(kind):
            sums = sum_by_key(np.hstack([sums, columns]), key_width)
        return sums

    def next_kind(self) -> int | None:
        return self._next and self._next["kind"]

    def unopened(self) -> Iterator[pa.RecordBatch]:
        """Yield the unread messages for forwarding to the same shard in the next stage."""
        unread = (
            message
            for group in ([self._next] if self._next else [], self._parcels)
            for message in group
        )
        for batch in batch_by_size(
            unread, lambda message: len(message["payload"]), 2**22
        ):
            yield _to_record_batch(
                (self.shard, message["kind"], True, 0, message["payload"])
                for message in batch
            )


@dataclass(frozen=True)
class Shards:
    """Hash partitioner that routes rows to a fixed number of shards.

    Routing depends only on a row's values and the partition id of the sending task, never on message arrival
    order. A task that is retried after an executor loss therefore routes every row identically.
    """

    count: int
    fan_out: int = FAN_OUT

    @classmethod
    def for_rows(cls, spark: SparkSession, rows: int) -> "Shards":
        """Choose a shard count that bounds the rows per shard and gives every core at least one shard."""
        return cls(
            max(math.ceil(rows / ROWS_PER_SHARD), spark.sparkContext.defaultParallelism)
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash the key columns to a shard id for each row."""
        return hash_columns(keys, seed=1) % self.count

    def send(
        self, kind: int, columns: np.ndarray, key_width: int = 1
    ) -> pa.RecordBatch:
        """Build messages that hash-partition the rows by their first ``key_width`` columns."""
        return self.send_to(self.of(columns[:key_width]), kind, columns)

    def send_to(
        self, shards: np.ndarray, kind: int, columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages routing each row to its given shard. Above ``fan_out`` shards, use a relay per shard range."""
        if self.count <= self.fan_out:
            return self._dealt(shards, kind, columns, direct=True)
        return self._dealt(
            shards // self.fan_out, kind, np.vstack([shards, columns]), direct=False
        )

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[Inbox], Iterator[pa.RecordBatch]],
        schema: str = MESSAGE_SCHEMA,
        table: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle the messages and call the handler with each shard's inbox.

        ``table`` holds stored messages that serve as a lookup table. If a hot key gives one of its shards several times
        the normal weight, the shard is replicated that many times to handle the skew, and each sender uses one replica.
        """
        if self.count > self.fan_out:
            indirect = messages.filter(~F.col("direct")).withColumn(
                "copy", F.spark_partition_id() % self.fan_out
            )
            messages = messages.filter("direct").unionByName(
                self._deliver(indirect, self._relay, MESSAGE_SCHEMA)
            )
        if table is None:
            return self._deliver(messages.withColumn("copy", F.lit(0)), handler, schema)

        # Safe to broadcast: at most one small row per shard.
        replica_counts = table.groupBy("shard").agg(
            (F.sum("weight") / ROWS_PER_SHARD).cast("int").alias("copies")
        )
        hot_shards = F.broadcast(replica_counts.filter("copies > 1"))
        num_replicas = F.coalesce("copies", F.lit(1))
        replicated = table.join(hot_shards, "shard", "left").withColumn(
            "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        salted = messages.withColumn("copy", F.spark_partition_id()).join(
            hot_shards, "shard", "left"
        )
        return self._deliver(
            replicated.unionByName(
                salted.withColumn("copy", F.col("copy") % num_replicas)
            ),
            handler,
            schema,
        )

    def _dealt(
        self, destinations: np.ndarray, kind: int, columns: np.ndarray, direct: bool
    ) -> pa.RecordBatch:
        order = np.argsort(
            destinations.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        offsets = run_offsets(destinations[order]).tolist()
        return _to_record_batch(
            (
                int(destinations[order[start]]),
                kind,
                direct,
                0,
                pack(columns.take(order[start:end], axis=1)),
            )
            for start, end in zip(offsets, offsets[1:])
        )

    def _relay(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        while (kind := inbox.next_kind()) is not None:
            for columns in inbox.stream(kind):
                yield self._dealt(columns[0], kind, columns[1:], direct=True)

    def _deliver(
        self, messages: DataFrame, handler: Callable[[Inbox], Iterator], schema: str
    ) -> DataFrame:
        def handle_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
            for (shard, _), shard_messages in groupby(
                rows, itemgetter("shard", "copy")
            ):
                yield from handler(Inbox(shard, shard_messages))

        partitioned = messages.select("shard", "copy", "kind", "payload").repartition(
            self.count, "shard", "copy"
        )
        return map_batches(
            partitioned.sortWithinPartitions("shard", "copy", "kind"),
            handle_shards,
            schema,
        )
