"""SentencePiece encoding by suffix-array matching, and decoding.

The uncached words of a batch are concatenated and indexed in a suffix array. A binary search finds the occurrences of
each piece. These lattice edges are sorted by position and relaxed to find the segmentation. The SentencePiece library
only loads the model and normalizes the text; the resulting ids match those of its own encoder.
"""

import codecs
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import (
    to_list_array,
    from_list_array,
    batch_by_size,
    lengths_to_offsets,
)
from lendmart.llm.lattice import GAP, MergeRelaxation, ScoreRelaxation, backtrack_path
from lendmart.llm.piece_model import PieceModel
from lendmart.llm.suffix_array import PieceMatcher, text_to_symbols
from lendmart.llm.tasks import compute_arrow_columns
from lendmart.llm.tokenizing import SharedTokenizer, Tokens

# Balances the fixed cost of a vocabulary search per index against edge memory (about 300 bytes per symbol).
SYMBOLS_PER_INDEX = 2**17
# Half the default cache size, because the worker also needs memory for the edges.
WORD_CACHE_SIZE = 2**20

_UNKNOWN_SURFACE = " ⁇ "

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class SuffixArrayEncoder:
    """Encodes pre-tokens and decodes ids using one SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel(content)
        self.normalize = model.normalize
        self.may_cut = model.possible_cuts()
        processor = model.library
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in model.pieces.items()
        }
        self._matcher = PieceMatcher(model.pieces)
        self._relaxation = (MergeRelaxation if model.is_bpe else ScoreRelaxation)(
            model.pieces, scores
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._unknown_id = processor.unk_id()

    def encode(self, strings: list[str]) -> Tokens:
        ids, lengths = zip(
            *map(self._encode_batch, batch_by_size(strings, len, SYMBOLS_PER_INDEX))
        )
        return Tokens(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))

    def _encode_batch(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbols = text_to_symbols("\0".join(strings) + "\0")
        offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        symbols[offsets[1:] - 1] = 0
        edges = self._matcher.edges(symbols, GAP)
        path = backtrack_path(edges, self._relaxation.last_edges(edges))
        path = path[symbols[edges.starts[path]] != 0]
        ids, starts = self._filled_gaps(edges.pieces[path], edges.starts[path], symbols)
        return ids, np.diff(np.searchsorted(starts, offsets))

    def _filled_gaps(
        self, ids: np.ndarray, starts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unmatched symbols. Without byte pieces, emit one unknown token per run."""
        is_gap = ids == GAP
        if not self._model.has_byte_pieces:
            keep_mask = ~(
                is_gap & np.roll(is_gap, 1) & (np.diff(starts, prepend=-2) == 1)
            )
            return np.where(is_gap, self._unknown_id, ids)[keep_mask], starts[keep_mask]
        code_points = symbols[starts[is_gap]] - np.uint32(1)
        token_counts = np.ones(len(ids), dtype=np.int64)
        token_counts[is_gap] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), dtype=np.uint8
        )
        ids = np.repeat(ids, token_counts)
        ids[ids == GAP] = self._byte_ids[utf8_bytes]
        return ids, np.repeat(starts, token_counts)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for every id, followed by the variants used at the start of a text."""
        processor = self._model.library
        surfaces = [b""] * processor.vocab_size()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self._unknown_id] = _UNKNOWN_SURFACE.encode()
        start_surfaces = list(surfaces)
        for piece, piece_id in self._model.pieces.items():
            surfaces[piece_id] = piece.encode()
            start_surfaces[piece_id] = piece.encode().removeprefix(
                b" " * self._model.drops_first_space
            )
        return pa.array(surfaces + start_surfaces, pa.binary())

    def decode(self, tokens: Tokens) -> pa.Array:
        """Decode token ids to text. Out-of-vocabulary ids decode as the unknown piece."""
        vocab_size = len(self._surfaces) // 2
        ids = np.where(
            (tokens.ids >= 0) & (tokens.ids < vocab_size), tokens.ids, self._unknown_id
        )
        is_empty = pc.binary_length(self._surfaces).to_numpy() == 0
        # A character cannot span a control token, so replace a continuation byte after one with the invalid byte 0xFF.
        after_control = np.flatnonzero(is_empty[ids[:-1]]) + 1
        ids[after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        starts = tokens.offsets[:-1]
        ends = tokens.offsets[1:]
        while (in_bounds := starts < ends).any():
            starts, ends = starts[in_bounds], ends[in_bounds]
            still_at_start = is_empty[ids[starts]]
            ids[starts] += vocab_size
            starts = starts[still_at_start] + 1
            ends = ends[still_at_start]
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), tokens.offsets), b""
        )
        return pa.array(
            [data.decode(errors="replace_each_byte") for data in joined.to_pylist()],
            pa.string(),
        )


def encode_pieces(
    docs: DataFrame, model_file: str, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``piece_ids`` and their count ``n_pieces`` to every row, without BOS or EOS tokens. Does not shuffle.

    With ``verify``, the ids are also decoded and ``round_trip`` flags whether the result matches the input. It is false
    where the model's normalization is lossy, e.g. it does not distinguish a space from the space marker U+2581.

    Null and empty texts have no pieces, and long texts are not truncated. Duplicate rows are each encoded, and empty
    input gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    tokenizer = SharedTokenizer.read(
        docs.sparkSession, model_file, SuffixArrayEncoder, WORD_CACHE_SIZE
    )

    def encode(texts: pa.Array) -> list:
        local_tokenizer = tokenizer.open()
        tokens = local_tokenizer.encode(texts)
        round_trip = (
            [
                pc.equal(
                    local_tokenizer.encoder.decode(tokens),
                    texts.cast(pa.string()).fill_null(""),
                )
            ]
            if verify
            else []
        )
        return [to_list_array(*tokens), np.diff(tokens.offsets), *round_trip]

    fields = {"piece_ids": "array<int>", "n_pieces": "bigint"} | (
        {"round_trip": "boolean"} if verify else {}
    )
    text = F.col(quote(text_column)).cast("string")
    return docs.withColumns(compute_arrow_columns(docs, text, encode, fields))


def decode_pieces(
    df: DataFrame, model_file: str, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each row's ids into a ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Control tokens produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    tokenizer = SharedTokenizer.read(
        df.sparkSession, model_file, SuffixArrayEncoder, WORD_CACHE_SIZE
    )

    def decode(id_lists: pa.Array) -> list:
        ids, offsets = from_list_array(id_lists)
        return [
            tokenizer.open().encoder.decode(
                Tokens(ids.fill_null(-1).to_numpy(), offsets)
            )
        ]

    ids = F.col(quote(ids_column)).cast("array<bigint>")
    return df.withColumns(compute_arrow_columns(df, ids, decode, {"decoded": "string"}))
