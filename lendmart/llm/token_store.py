"""Store the token ids of a corpus in entropy-coded binary blocks, ordered by document id.

A store is a directory containing ``frequencies``, the table shared by all blocks, and ``blocks``. Each block holds whole
documents and decodes independently. Blocks are stored as values in Parquet files, so Spark can commit them on any file
system despite task failures and skip files by document id range. Block layout (all little-endian):

    header       "TOK1", frequency table CRC-32, document count, lane count, tokens between checkpoints (u32 each),
                 token offset of this block in the corpus (u64)
    documents    document ids (i64), followed by their token counts (u32)
    checkpoints  see ``rans.checkpoint_dtype``
    stream       encoded words (u32)
    checksum     CRC-32 of all the above (u32)
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.llm import rans
from lendmart.llm.arrays import to_list_array, batch_by_size, lengths_to_offsets
from lendmart.llm.tasks import (
    select_texts_with_ids,
    map_batches,
    iter_text_slices,
    scratch_space,
)
from lendmart.llm.tokenizing import SharedTokenizer
from lendmart.sources.tables import write_table

TOKENS_PER_BLOCK = 2**20

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIIIQ")
_STAGED_SCHEMA = (
    "part int, in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "counts map<bigint, bigint>, id_bytes int, ids binary"
)
_BLOCKS_SCHEMA = (
    "start bigint, first_doc_id bigint, last_doc_id bigint, block binary, part string"
)
_DECODED_FIELDS = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids_crc32": "bigint",
    "ids": "array<int>",
}


class Block(NamedTuple):
    """A block of consecutive documents, beginning at token offset ``start`` in the corpus."""

    start: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    coded: rans.EncodedBlock

    def to_bytes(self, table: rans.FrequencyTable) -> bytes:
        n_lanes = self.coded.checkpoints["states"].shape[1]
        header = _HEADER.pack(
            _MAGIC,
            table.checksum,
            len(self.doc_ids),
            n_lanes,
            self.coded.stride,
            self.start,
        )
        arrays = (
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            self.coded.checkpoints,
            self.coded.words,
        )
        body = b"".join([header, *(array.tobytes() for array in arrays)])
        return body + zlib.crc32(body).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, data: bytes, table: rans.FrequencyTable) -> "Block":
        body = memoryview(data)[:-4]
        if (
            len(body) < _HEADER.size
            or zlib.crc32(body).to_bytes(4, "little") != data[-4:]
        ):
            raise rans.CorruptBlockError("a block does not match its checksum")
        magic, table_checksum, n_docs, n_lanes, stride, start = _HEADER.unpack_from(
            body
        )
        if (magic, table_checksum) != (_MAGIC, table.checksum):
            raise rans.CorruptBlockError(
                "a block was not written with this frequency table"
            )
        doc_ids = np.frombuffer(body, "<i8", n_docs, _HEADER.size)
        lengths = np.frombuffer(body, "<u4", n_docs, _HEADER.size + 8 * n_docs).astype(
            np.int64
        )
        n_tokens = int(lengths.sum())
        position = _HEADER.size + 12 * n_docs
        checkpoints = np.frombuffer(
            body, rans.checkpoint_dtype(n_lanes), -(-n_tokens // stride), position
        )
        words = np.frombuffer(body, "<u4", offset=position + checkpoints.nbytes)
        return cls(
            start,
            doc_ids,
            lengths,
            rans.EncodedBlock(n_tokens, stride, checkpoints, words),
        )


def _stage_blocks(
    texts: DataFrame, tokenizer: SharedTokenizer, end_id: int, tokens_per_block: int
) -> DataFrame:
    """Sort and tokenize texts into staged blocks, each with a token histogram and its offset within the partition."""

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc_ids, text_slice in iter_text_slices([batch]):
                ids, offsets = tokenizer.open().encode(text_slice)
                yield batch["part"][:1].to_numpy(), doc_ids, np.diff(
                    offsets
                ) + 1, np.insert(ids, offsets[1:], end_id)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset_in_partition = 0
        for slices in batch_by_size(
            tokenize_batches(batches), lambda arrays: len(arrays[-1]), tokens_per_block
        ):
            partition_ids, doc_ids, lengths, ids = map(np.concatenate, zip(*slices))
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            downcast_ids = ids.astype(np.min_scalar_type(len(counts)))
            yield pa.record_batch(
                {
                    "part": partition_ids[:1],
                    "in_part": [offset_in_partition],
                    "n_tokens": [len(ids)],
                    "doc_ids": [doc_ids],
                    "lengths": [lengths],
                    "counts": pa.MapArray.from_arrays(
                        [0, len(distinct_ids)], distinct_ids, counts[distinct_ids]
                    ),
                    "id_bytes": pa.array([downcast_ids.itemsize], pa.int32()),
                    "ids": [pa.compress(downcast_ids, "zstd", asbytes=True)],
                }
            )
            offset_in_partition += len(ids)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(
        sorted_texts.withColumn("part", F.spark_partition_id()),
        stage_partition,
        _STAGED_SCHEMA,
    )


def _build_frequency_table(staged: DataFrame, end_id: int) -> rans.FrequencyTable:
    """Build the frequency table from corpus-wide token counts. Collects one row per distinct token id to the driver."""
    totals = (
        staged.select(F.explode("counts")).groupBy("key").agg(F.sum("value")).toArrow()
    )
    ids, counts = (column.to_numpy() for column in totals.columns)
    return rans.FrequencyTable.from_counts(
        np.bincount(np.append(ids, end_id), np.append(counts, 1))
    )


def _encode_blocks(staged: DataFrame, table: rans.FrequencyTable) -> DataFrame:
    broadcast_table = staged.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            raw = pa.decompress(row["ids"], row["n_tokens"] * row["id_bytes"], "zstd")
            encoded = rans.encode(
                np.frombuffer(raw, dtype=f"u{row['id_bytes']}"), broadcast_table.value
            )
            block = Block(
                row["start"],
                np.array(row["doc_ids"]),
                np.array(row["lengths"]),
                encoded,
            )
            yield pa.record_batch(
                {
                    "start": [block.start],
                    "first_doc_id": block.doc_ids[:1],
                    "last_doc_id": block.doc_ids[-1:],
                    "block": [block.to_bytes(broadcast_table.value)],
                    "part": [f"{row['part']:08d}"],
                }
            )

    # One row per range partition, so the unpartitioned window stays small.
    sizes = staged.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    with_offsets = staged.drop("counts").join(F.broadcast(offsets), "part")
    return map_batches(
        with_offsets.withColumn("start", F.col("before") + F.col("in_part")),
        encode,
        _BLOCKS_SCHEMA,
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which must be accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        tokens_per_block: int = TOKENS_PER_BLOCK,
    ) -> "TokenStore":
        """Overwrite the store with the tokenized documents, appending ``end_id`` to each.

        Null or empty text is stored as just ``end_id``. Long texts are never split or truncated; the block grows to
        fit. Rows with a null id cannot be ordered and are dropped. Rows with duplicate ids are all stored, ordered by
        text. Empty input produces a store with no blocks. Other columns are ignored.
        """
        tokenizer = SharedTokenizer.read(self.spark, tokenizer_file)
        texts = select_texts_with_ids(docs, id_column, text_column)
        with scratch_space(self.spark) as scratch:
            staged = scratch.materialize(
                _stage_blocks(texts, tokenizer, end_id, tokens_per_block)
            )
            table = _build_frequency_table(staged, end_id)
            freqs = pa.table(
                {
                    "id": np.arange(len(table.frequencies)),
                    "frequency": table.frequencies.view(np.int64),
                }
            )
            write_table(
                self.spark.createDataFrame(freqs).coalesce(1),
                f"{self.path}/frequencies",
                codec=None,
            )
            blocks = _encode_blocks(staged, table).sortWithinPartitions("part", "start")
            write_table(blocks, f"{self.path}/blocks", ["part"], codec=None)
        return self

    def frequency_table(self) -> rans.FrequencyTable:
        freqs = (
            self.spark.read.schema("id bigint, frequency bigint")
            .parquet(f"{self.path}/frequencies")
            .toArrow()
        )
        return rans.FrequencyTable(freqs.sort_by("id")["frequency"].to_numpy())

    def read(
        self,
        columns: Sequence[str] = tuple(_DECODED_FIELDS),
        between: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Decode documents in parallel, optionally filtered to the inclusive id range ``between``.

        Available columns are ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` (both include
        the end token), and ``ids_crc32``. A corrupt block fails its task with ``CorruptBlockError``.
        """
        table = self.spark.sparkContext.broadcast(self.frequency_table())
        min_id, max_id = between or (-(2**63), 2**63 - 1)

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for data in (data.as_py() for batch in batches for data in batch["block"]):
                block = Block.from_bytes(data, table.value)
                first = np.searchsorted(block.doc_ids, min_id)
                end = np.searchsorted(block.doc_ids, max_id, "right")
                if first == end:
                    continue
                bounds = lengths_to_offsets(block.lengths)[first : end + 1]
                ids, offsets = (
                    rans.decode(block.coded, table.value, bounds[0], bounds[-1]),
                    bounds - bounds[0],
                )
                decoded = {
                    "doc_id": block.doc_ids[first:end].copy(),
                    "start": block.start + bounds[:-1],
                    "n_tokens": block.lengths[first:end],
                    "ids_crc32": [
                        rans.compute_crc32(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                    "ids": to_list_array(ids, offsets),
                }
                yield pa.record_batch({name: decoded[name] for name in columns})

        blocks = self.spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self.path}/blocks")
        matching = blocks.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
        return map_batches(
            matching.select("block"),
            decode,
            ", ".join(f"{name} {_DECODED_FIELDS[name]}" for name in columns),
        )
