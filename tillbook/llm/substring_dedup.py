"""Substring deduplication: remove long passages that already appear in an earlier document.

Texts are shuffled once into blocks of a few megabytes. The first pass adds each block's word
windows to a count-min sketch. The merged sketch can only overestimate, so the second pass safely
skips windows with a count of one and groups the rest by a 128-bit BLAKE2 digest of their words.
Each block deduplicates locally and emits each digest once. This limits skew: even a passage shared
by a third of the corpus produces at most one row per block.

The sketch keys each window by its anchor, the minimum hash of its n-grams of half the window length.
Identical windows have identical anchors, so no duplicates are missed. Adjacent windows usually
share an anchor, which makes the sketch about ten times smaller than with one counter per window.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from tillbook.llm.count_min import PIECE_SCHEMA, ShardedSketch, splitmix64_hash
from tillbook.llm.documents import doc_id, text_or_empty
from tillbook.llm.text_blocks import assign_blocks

_NO_ID_RANK = np.iinfo(np.int64).max
_HASH_BASE = 0x9E3779B97F4A7C15
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Only used to size the sketch. Shorter words add collisions and slow down the second pass, but do
# not affect correctness.
_BYTES_PER_WORD = 6

_CLAIM_SCHEMA = "high long, low long, rank long, block long, starts array<int>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 4 << 20,
    sketch: ShardedSketch | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input
    document with a smaller id. The remaining words are joined by single spaces. Duplicates within
    a document or between rows with the same id are kept. A null id is treated as the largest
    possible id, and a null text has no words. Other columns are ignored, and empty input returns
    no rows. If ``sketch`` is omitted, one is created based on the corpus size.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    texts_with_block, corpus_bytes = assign_blocks(texts, block_bytes)
    words_per_anchor = max(1, window // 4)
    sketch = sketch or ShardedSketch.for_keys(
        corpus_bytes // _BYTES_PER_WORD // words_per_anchor
    )

    def count_anchors(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        anchors, _ = _Block(rows, window).anchors()
        return sketch.pieces(key[0].as_py(), anchors)

    def find_candidates(
        key: tuple[pa.Scalar, ...], rows: pa.Table, sketch_cells: pa.Table
    ) -> pa.Table:
        block = _Block(rows, window)
        anchors, run_lengths = block.anchors()
        is_candidate = sketch.may_repeat(
            anchors, flatten_lists(sketch_cells["cells"])[0]
        )
        return block.claims(
            key[0].as_py(), block.window_starts()[np.repeat(is_candidate, run_lengths)]
        )

    def remove_windows(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _Block(rows, window).without_windows(
            flatten_lists(duplicates["starts"])[0]
        )

    # All three passes reuse the same shuffle exchange.
    blocks = texts_with_block.repartition("block").groupBy("block")
    sketch_cells = sketch.merged(blocks.applyInArrow(count_anchors, PIECE_SCHEMA))
    candidates = blocks.cogroup(sketch_cells.groupBy("block")).applyInArrow(
        find_candidates, _CLAIM_SCHEMA
    )
    duplicates = (
        candidates.withColumn(
            "first", F.min("rank").over(Window.partitionBy("high", "low"))
        )
        .filter("rank IS NULL OR rank > first")
        .select("block", "starts")
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        remove_windows, _RESULT_SCHEMA
    )


class _Block:
    """A block of documents, sorted so that block-wide word indices are the same in every pass."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._window = window
        self._ids = rows["doc_id"]
        self._texts = [_normalize_whitespace(text) for text in rows["text"].to_pylist()]
        self._n_words = np.array([text.count(b" ") for text in self._texts], np.int64)
        self._owner = np.repeat(
            np.arange(len(self._texts), dtype=np.int32), self._n_words
        )

    def window_starts(self) -> np.ndarray:
        """Return the starting word index of every window that fits within a single document."""
        end_doc_idx = self._owner[self._window - 1 :]
        return np.flatnonzero(self._owner[: len(end_doc_idx)] == end_doc_idx)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode each document's window anchors, returning anchors and run lengths."""
        starts = self.window_starts()
        if not len(starts):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = _word_hashes(*self._joined())
        ngram_size = (self._window + 1) // 2
        min_hashes = _sliding_minimum(
            _rolling_hashes(hashes, ngram_size), self._window - ngram_size + 1
        )
        anchors = min_hashes[starts]
        run_starts = np.flatnonzero(run_start_mask(anchors, self._owner[starts]))
        return anchors[run_starts], np.diff(run_starts, append=len(starts))

    def claims(self, block_id: int, starts: np.ndarray) -> pa.Table:
        """Return one candidate row per distinct window at ``starts``.

        Each row holds the window's digest, its smallest document id in this block and its start
        indices for that id. An extra row with a null rank lists the windows already identified as
        duplicates within the block.
        """
        ranks = pc.fill_null(self._ids, _NO_ID_RANK).to_numpy()[self._owner[starts]]
        high, low = self._digests(starts)
        # Documents are already in rank order, which this stable sort preserves for each digest.
        order = np.lexsort((low, high))
        high = high[order]
        low = low[order]
        ranks = ranks[order]
        starts = starts[order]
        is_first = run_start_mask(high, low)
        group_ids = np.cumsum(is_first) - 1
        is_min_rank = ranks == ranks[is_first][group_ids]
        return pa.table(
            {
                "high": np.append(high[is_first], block_id),
                "low": np.append(low[is_first], block_id),
                "rank": pa.concat_arrays(
                    [pa.array(ranks[is_first]), pa.nulls(1, pa.int64())]
                ),
                "block": np.full(is_first.sum() + 1, block_id),
                "starts": to_list_array(
                    np.append(
                        np.bincount(group_ids[is_min_rank]),
                        np.count_nonzero(~is_min_rank),
                    ),
                    np.concatenate((starts[is_min_rank], starts[~is_min_rank])).astype(
                        np.int32
                    ),
                ),
            }
        )

    def without_windows(self, starts: np.ndarray) -> pa.Table:
        """Return the documents with all words in the windows at ``starts`` removed."""
        size = len(self._owner) + 1
        start_counts = np.bincount(starts, minlength=size)
        drop_mask = (
            np.cumsum(
                start_counts - np.bincount(starts + self._window, minlength=size)
            )[:-1]
            > 0
        )
        n_removed = np.bincount(self._owner[drop_mask], minlength=len(self._texts))
        doc_offsets = lengths_to_offsets(self._n_words)
        texts = [text[:-1] for text in self._texts]
        for i in np.flatnonzero(n_removed):
            words = zip(
                texts[i].split(),
                drop_mask[doc_offsets[i] : doc_offsets[i + 1]].tolist(),
            )
            texts[i] = b" ".join(word for word, is_removed in words if not is_removed)
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": self._n_words,
                "n_removed": n_removed,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the two 64-bit halves of each window's BLAKE2 digest."""
        buffer, offsets = self._joined()
        digests = bytearray()
        for start, end in zip(
            offsets[starts].tolist(), offsets[starts + self._window].tolist()
        ):
            digests += blake2b(buffer[start:end], digest_size=16).digest()
        return np.frombuffer(digests, "<i8").reshape(-1, 2).T

    def _joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words in one buffer, with their byte offsets and a final end offset."""
        buffer = b"".join(self._texts)
        return buffer, np.append(
            0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
        )


def _normalize_whitespace(text: bytes) -> bytes:
    """Normalize whitespace so that every word is followed by exactly one space."""
    normalized = text.translate(_TO_SPACES).strip()
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized and normalized + b" "


def _word_hashes(buffer: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash each word's length and first and last eight bytes, which suffices for the sketch."""
    uint64_view = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=1)
    lengths = np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = uint64_view[offsets[:-1]] << excess_bits
    suffixes = uint64_view[np.maximum(offsets[:-1], offsets[1:] - 8)] << excess_bits
    return splitmix64_hash(
        splitmix64_hash(prefixes, 0) + suffixes + lengths.astype(np.uint64), 1
    )


def _rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2 ** 64, of every ``length`` consecutive values."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    shifted = prefix_sums[length:] - prefix_sums[:-length]
    return shifted * np.cumprod(
        np.full(len(shifted), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the minimum of every ``length`` consecutive values by doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
