"""Byte-level BPE encoding and decoding using a supplied rank file.

A regex pre-tokenizes text into pieces, and BPE merges are applied to each piece independently.
Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk may start
mid-piece, but the pattern has no lookbehind, so adjacent chunks agree from their first shared
piece boundary (the ``seam`` column) onward. Chunks are aligned at these boundaries and then also
encoded in parallel. If one piece spans an entire overlap, there is no shared boundary, so the
chunks are concatenated and pre-tokenized again.
"""

import base64
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    length,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from tillbook.errors import TillbookError
from tillbook.llm.batches import to_list_array, slice_batches
from tillbook.llm.documents import row_key, text_or_empty
from tillbook.llm.text_blocks import explode_parts, explode_repeats

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limit the vocabulary size because it is broadcast to every executor.
MAX_RANK_FILE_BYTES = 32 << 20

# Splitting a contraction can cause incorrect boundaries this many characters from a chunk edge.
_MAX_CONTRACTION_LENGTH = 3
_PRIVATE_USE_CHARACTER = "\ue000"


class BytePairCodec:
    """BPE encoder and decoder backed by a ``.tiktoken`` rank file, without special tokens.

    Token ids are independent of chunk and overlap sizes, and text that fits in one chunk is
    encoded without a shuffle. Null or empty text produces no tokens. Each row is encoded from its
    own text, including duplicate rows and rows with a null or non-unique ``doc_id``. Other columns
    are ignored, and empty input produces no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | Path,
        chunk_chars: int = 1 << 15,
        overlap: int = 256,
    ) -> None:
        if not 0 < overlap <= chunk_chars or chunk_chars <= _MAX_CONTRACTION_LENGTH:
            raise ValueError(
                "overlap must be from 1 to chunk_chars, and that at least 4"
            )
        path = Path(rank_file)
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise TillbookError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._splitter = _PreTokenizer()
        self._chunk_chars = chunk_chars
        self._overlap = overlap

    def encode(self, docs: DataFrame, *, round_trip: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its full text.

        ``round_trip`` adds a ``decoded`` column with the decoded bytes. Unlike a separate call to
        :meth:`decode`, this avoids a second Python worker per task.
        """
        texts = docs.select(row_key(), text_or_empty()).select("row_key.*", "text")
        is_long = length("text") > self._chunk_chars + self._overlap
        encoded_long = self._encode_in_chunks(texts.filter(is_long))
        if round_trip:
            encoded_long = encoded_long.withColumn("decoded", self.decode(col("ids")))
        return self._encode_whole(texts.filter(~is_long), round_trip).unionByName(
            encoded_long
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to concatenated bytes, or null if any id is null or unknown."""
        ranks = self._ranks

        @arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Decoder(ranks.value).decode, batches)

        return decoded(ids)

    def _encode_whole(self, texts: DataFrame, round_trip: bool) -> DataFrame:
        ranks, pre_tokenizer = self._ranks, self._splitter

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _PieceEncoder(ranks.value)
            decoder = _Decoder(ranks.value)
            for batch in slice_batches(batches):
                ids = encoder.encode(
                    map(pre_tokenizer.pieces, batch["text"].to_pylist())
                )
                rows = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
                yield (
                    rows.append_column("decoded", decoder.decode(ids))
                    if round_trip
                    else rows
                )

        schema = "doc_id long, ids array<int>" + (
            ", decoded binary" if round_trip else ""
        )
        return texts.select("doc_id", "text").mapInArrow(encode_batches, schema)

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        ranks, pre_tokenizer = self._ranks, self._splitter

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _PieceEncoder(ranks.value)
            for batch in batches:
                ids = encoder.encode(
                    _merge_chunk_pieces(group.as_py(), pre_tokenizer)
                    for group in batch["chunks"]
                )
                yield batch.drop_columns("chunks").append_column("ids", ids)

        schema = "doc_id long, text_hash long, repeats long, begin long, ids array<int>"
        # Restore duplicate rows with a two-stage explode so no single task writes all the copies.
        copies_per_part = ceil(sqrt("repeats"))
        return (
            _group_chunks_by_boundary(
                _split_chunks(texts, pre_tokenizer, self._chunk_chars, self._overlap)
            )
            .mapInArrow(encode_batches, schema)
            .withColumn("part", explode_parts(copies_per_part))
            .groupBy("doc_id", "text_hash", "repeats", "part")
            .agg(
                flatten(sort_array(collect_list(struct("begin", "ids"))).ids).alias(
                    "ids"
                )
            )
            .withColumn("repeat", explode_repeats(copies_per_part))
            .select("doc_id", "ids")
        )


class _PreTokenizer:
    """Applies the split pattern consistently with tiktoken's Unicode tables.

    The ``regex`` module may recognize letters and digits from a newer Unicode version. These are
    masked before matching so that text containing them is split the same way as in tiktoken.
    """

    def __init__(self) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        alnum_pattern = r"[\p{L}\p{N}]{1,64}"
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
        regex_chars = "".join(
            regex.findall(alnum_pattern, code_points.decode("utf-32-le", "ignore"))
        )
        probe = _encoding(alnum_pattern, {bytes([byte]): byte for byte in range(256)})
        self._newer = frozenset(regex_chars).difference(
            probe.decode(probe.encode_ordinary(regex_chars))
        )
        self._hiding = dict.fromkeys(map(ord, self._newer), _PRIVATE_USE_CHARACTER)

    def pieces(self, text: str) -> list[str]:
        """Split text into pattern matches that concatenate back to the original text."""
        if text.isascii() or self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._hiding))
        return [text[match.start() : match.end()] for match in matches]


class _PieceEncoder(dict):
    """Maps pieces to packed token ids, with a bounded cache for short pieces."""

    MOST_PIECES = 1 << 18
    LONGEST_PIECE = 32

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._merge = _encoding(r"(?s).+", ranks).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self._merge(piece), np.int32).tobytes()
        if len(self) < self.MOST_PIECES and len(piece) <= self.LONGEST_PIECE:
            self[piece] = packed
        return packed

    def encode(self, texts: Iterable[Sequence[str]]) -> pa.ListArray:
        """Encode pre-tokenized texts as lists of token ids."""
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array([len(buffer) // ids.itemsize for buffer in packed], ids)


class _Decoder:
    """Decodes token ids using a rank-to-bytes lookup table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to its concatenated bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        tokens = to_list_array(
            lengths, self._tokens.take(pc.if_else(in_range, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)


def _encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_chunks(
    texts: DataFrame, pre_tokenizer: _PreTokenizer, stride: int, overlap: int
) -> DataFrame:
    """Split each distinct row into overlapping chunks and compute their piece ``lengths``.

    ``head`` and ``tail`` hold the piece boundaries in the leading and trailing overlaps, as offsets
    into the full text. Boundaries near the chunk's end are excluded as possible chunking artifacts.
    """

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = [
                [
                    text[start : start + stride + overlap]
                    for start in range(0, len(text) - overlap, stride)
                ]
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("chunks", pa.array(chunks))

    def pre_tokenize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = {"lengths": [], "head": [], "tail": []}
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                lengths = [len(piece) for piece in pre_tokenizer.pieces(text)]
                offsets = np.cumsum([0, *lengths])
                safe_offsets = offsets[offsets <= len(text) - _MAX_CONTRACTION_LENGTH]
                columns["lengths"].append(lengths)
                columns["head"].append(
                    (start + safe_offsets[safe_offsets < overlap]).tolist()
                )
                columns["tail"].append(
                    (start + safe_offsets[safe_offsets >= stride]).tolist()
                )
            for name, values in columns.items():
                batch = batch.append_column(
                    name, pa.array(values, pa.list_(pa.int32()))
                )
            yield batch

    chunks = (
        texts.mapInArrow(
            chunk_texts, "doc_id long, text_hash long, chunks array<string>"
        )
        .select("doc_id", "text_hash", posexplode("chunks").alias("number", "text"))
        .groupBy("doc_id", "text_hash", (col("number") * stride).alias("start"), "text")
        .agg(count("*").alias("repeats"))
    )
    boundary_schema = "lengths array<int>, head array<int>, tail array<int>"
    return chunks.mapInArrow(
        pre_tokenize_chunks, f"{chunks.schema.toDDL()}, {boundary_schema}"
    )


def _group_chunks_by_boundary(chunks: DataFrame) -> DataFrame:
    """Return one row per segment between shared boundaries, with the segment's ``chunks``."""
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    shared_boundary = array_min(array_intersect(lag("tail").over(doc_window), "head"))
    chunk = struct("start", "seam", "next_seam", "text", "lengths")
    segment_keys = ("doc_id", "text_hash", "repeats", "begin")
    return (
        chunks.withColumn("seam", when(col("start") == 0, 0).otherwise(shared_boundary))
        .withColumn("next_seam", lead("seam").over(doc_window))
        .withColumn("begin", F.max("seam").over(doc_window).cast("long"))
        .repartition(*segment_keys)
        .groupBy(*segment_keys)
        .agg(sort_array(collect_list(chunk)).alias("chunks"))
    )


def _merge_chunk_pieces(chunks: list[dict], pre_tokenizer: _PreTokenizer) -> list[str]:
    """Return the pieces between the first chunk's ``seam`` and the last chunk's ``next_seam``."""
    first, last = chunks[0], chunks[-1]
    trimmed_texts = (
        chunk["text"][: next_chunk["start"] - chunk["start"]]
        for chunk, next_chunk in pairwise(chunks)
    )
    text = "".join(trimmed_texts) + last["text"]
    begin = first["seam"] - first["start"]
    end = len(text) if last["next_seam"] is None else last["next_seam"] - first["start"]
    if len(chunks) == 1:
        offsets = accumulate(first["lengths"], initial=0)
    else:
        offsets = accumulate(
            map(len, pre_tokenizer.pieces(text[begin:])), initial=begin
        )
    return [text[a:b] for a, b in pairwise(offsets) if begin <= a and b <= end]
