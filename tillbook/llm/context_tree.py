"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is coded as eight binary decisions. Every bit prefix has its own tree, whose nodes are
contexts of 0 to ``depth`` preceding bytes. A node mixes its Krichevsky-Trofimov (KT) estimate and
the product of its children's probabilities with equal weights, which averages over all prunings
of the tree. Counts come from the training texts and stay fixed during scoring, so a byte's code
length depends only on its n-gram: the byte plus its context.

Subtrees are sharded by the two most recent context bytes and computed in separate tasks. Each
shard holds at most 256 ** 3 n-grams, and the two levels above the shards have at most 65,535 nodes.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tillbook.llm.batches import lengths_to_offsets, run_start_mask

DEPTHS = range(2, 5)
BOUNDARY = b"\n"

_SHARD_DEPTH = 2
_ROOT_SCHEMA = (
    "latest long, prefix long, zeros double, ones double, log_weighted double"
)


def extract_byte_ngrams(texts: Sequence[bytes], depth: int) -> np.ndarray:
    """Return the n-gram ending at each byte, packed into an integer.

    The byte itself is most significant, followed by its context from most to least recent. Each
    text is left-padded with ``BOUNDARY``.
    """
    padding = BOUNDARY * depth
    stream = padding.join([b"", *texts]) + bytes(8)
    windows = np.ndarray(len(stream) - 8, "<i8", stream, strides=1)
    is_valid = np.ones(len(windows), bool)
    ends = lengths_to_offsets([len(text) + depth for text in texts])[1:]
    is_valid[ends[:, None] - 1 - np.arange(depth)] = False
    return windows[is_valid] & ((1 << 8 * (depth + 1)) - 1)


def add_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given its context.

    Expects packed n-grams in ``item`` and their training counts in ``trained``.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    shard_key = shiftright("item", 8 * (depth - _SHARD_DEPTH)).bitwiseAND(0xFFFF)
    shards = counts.withColumn("shard", shard_key).groupBy("shard")

    def compute_root_stats(ngrams: pa.Table) -> pa.Table:
        subtree = _Subtree(ngrams, depth)
        return pa.concat_tables(subtree.roots(bit) for bit in range(8))

    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    roots = (
        shards.applyInArrow(compute_root_stats, _ROOT_SCHEMA)
        .groupBy("latest", "prefix")
        .agg(*sums)
    )
    top_level_terms, subtree_weights = _compute_top_level_terms(roots.toArrow())

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        subtree, log10_p = _Subtree(ngrams, depth), 0.0
        for bit in range(8):
            prefix, value = subtree.decision(bit)
            subtree_terms = subtree_weights[
                subtree.latest, prefix
            ] * subtree.predictions(bit)
            log10_p += np.log10(
                top_level_terms[value, subtree.latest, prefix] + subtree_terms
            )
        return ngrams.drop_columns("shard").append_column("log10_p", pa.array(log10_p))

    return shards.applyInArrow(score_ngrams, f"{counts.schema.toDDL()}, log10_p double")


class _Subtree:
    """Context subtree for n-grams that share their two most recent context bytes."""

    def __init__(self, ngrams: pa.Table, depth: int) -> None:
        items = ngrams["item"].to_numpy()
        self._depth = depth
        self._counts = ngrams["trained"].to_numpy()
        self._bytes = items >> 8 * depth
        self._contexts = items & ((1 << 8 * depth) - 1)
        self.latest = int(self._contexts[0] >> 8 * (depth - 1))

    def decision(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's prefix before ``bit`` (with a leading 1) and the value of that bit."""
        return (self._bytes | 256) >> (8 - bit), (self._bytes >> (7 - bit)) & 1

    def roots(self, bit: int) -> pa.Table:
        """Return the counts and log weighted probability at the root of each prefix's subtree."""
        nodes, counts, _, log_weighted = self._levels(bit)[-1]
        prefixes = np.empty(len(log_weighted), np.int64)
        prefixes[nodes] = self.decision(bit)[0]
        return pa.table(
            {
                "latest": np.full(len(prefixes), self.latest),
                "prefix": prefixes,
                "zeros": counts[0],
                "ones": counts[1],
                "log_weighted": log_weighted,
            }
        )

    def predictions(self, bit: int) -> np.ndarray:
        """Return the probability the subtree assigns to the given bit of each n-gram."""
        _, value = self.decision(bit)
        mixture = 0.0
        for nodes, counts, kt_weight, _ in self._levels(bit):
            estimate = _kt_next_bit_probabilities(counts)[value, nodes]
            mixture = kt_weight[nodes] * estimate + (1 - kt_weight[nodes]) * mixture
        return mixture

    def _levels(self, bit: int) -> list[tuple[np.ndarray, ...]]:
        """Return each level's node indices, counts, weights and log probabilities, leaves first."""
        prefix, value = self.decision(bit)
        keys, nodes = np.unique(
            prefix << 8 * self._depth | self._contexts, return_inverse=True
        )
        counts = np.array(
            [np.bincount(nodes, self._counts * (value == v)) for v in (0, 1)]
        )
        log_weighted = _kt_log_probabilities(counts)
        levels = [(nodes, counts, np.ones(len(keys)), log_weighted)]
        for _ in range(self._depth - _SHARD_DEPTH):
            is_first_child = run_start_mask(keys >> 8)
            parents = np.cumsum(is_first_child) - 1
            keys, nodes = keys[is_first_child] >> 8, parents[nodes]
            counts = np.array([np.bincount(parents, row) for row in counts])
            kt_weight, log_weighted = _compute_node_weights(
                counts, np.bincount(parents, log_weighted)
            )
            levels.append((nodes, counts, kt_weight, log_weighted))
        return levels


def _compute_top_level_terms(roots: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed order-0 and order-1 mixture terms and the remaining subtree weights.

    Terms are indexed by bit value, most recent context byte and prefix; weights by the last two.
    """
    indices = roots["latest"].to_numpy(), roots["prefix"].to_numpy()
    counts = np.zeros((2, 256, 256))
    log_children = np.zeros((256, 256))
    counts[0][indices], counts[1][indices] = (
        roots["zeros"].to_numpy(),
        roots["ones"].to_numpy(),
    )
    log_children[indices] = roots["log_weighted"].to_numpy()
    kt_weight, log_weighted = _compute_node_weights(counts, log_children)

    root_counts = counts.sum(axis=1, keepdims=True)
    root_weight, _ = _compute_node_weights(
        root_counts, log_weighted.sum(axis=0, keepdims=True)
    )
    terms = root_weight * _kt_next_bit_probabilities(root_counts)
    terms = terms + (1 - root_weight) * kt_weight * _kt_next_bit_probabilities(counts)
    return terms, (1 - root_weight) * (1 - kt_weight)


def _compute_node_weights(
    counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior weight of each node's KT estimate and its log weighted probability."""
    log_kt = _kt_log_probabilities(counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return np.exp(log_kt - log_sum), log_sum - math.log(2)


def _kt_next_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being 0 and 1."""
    return (counts + 0.5) / (counts.sum(axis=0) + 1)


def _kt_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=0)
    return log_numerator - _log_gamma(counts.sum(axis=0) + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
