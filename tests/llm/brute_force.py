"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = {
        "assign": (
            f"{key_pattern}([A-Za-z0-9+/_.=-]+)",
            lambda match: len(match[2]) >= 8,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
    }
    return sorted(_find_spans(text, rules), key=lambda span: span[1])


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_valid_card_number(match: re.Match) -> bool:
        reversed_digits = get_digits(match)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            16 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, rules)


def _find_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def simhash(text: str | None) -> int:
    tokens = split_lowercase_words(text)
    shingles = (
        [tokens[i : i + 4] for i in range(max(1, len(tokens) - 3))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    ids = sorted(fingerprints)
    hashes = np.array([fingerprints[node] for node in ids], np.uint64)
    component_by_node: dict[int, int] = {}
    for root in ids:
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = root
                is_neighbor = (
                    np.bitwise_count(hashes ^ np.uint64(fingerprints[node]))
                    <= max_distance
                )
                frontier += [ids[index] for index in np.flatnonzero(is_neighbor)]
    return component_by_node


def remove_repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen_ngrams, retained_tokens = set(), {}
    for doc_id in sorted(texts):
        tokens = split_words(texts[doc_id])
        ngrams = [
            " ".join(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        removed_indices = {start + i for start in starts for i in range(window_size)}
        retained_tokens[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
        seen_ngrams.update(ngrams)
    return retained_tokens


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's total, known and training token counts and its add-one smoothed score."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    return [
        (
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in frequencies
            ),
        )
        for frequencies in (
            [counts[token] for token in [*split_lowercase_words(text), None]]
            for text in texts
        )
    ]


def context_tree_score(
    train_texts: list[str | None], text: str | None, depth: int
) -> float:
    """Return the log10 probability of ``text`` under context-tree weighting.

    Each bit's probability is the exact ratio of the tree's probability with and without that bit.
    """

    def iter_bit_events(text: str | None):
        data = b"\n" * depth + " ".join(split_lowercase_words(text)).encode() + b"\n"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for n in range(8):
                yield bits[:n], (data[i - depth : i][::-1], bits[n])

    def weighted_prob(events: list[tuple[bytes, str]], level: int) -> Fraction:
        estimate = Fraction(1)
        bit_counts = Counter()
        children = defaultdict(list)
        for context, bit in events:
            estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
            bit_counts[bit] += 1
            children[context[level : level + 1]].append((context, bit))
        if level == depth:
            return estimate
        return (
            estimate
            + math.prod(weighted_prob(child, level + 1) for child in children.values())
        ) / 2

    trees = defaultdict(list)
    for prefix, event in (
        item for train_text in train_texts for item in iter_bit_events(train_text)
    ):
        trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_prob([*trees[prefix], event], 0) / weighted_prob(trees[prefix], 0)
        )
        for prefix, event in iter_bit_events(text)
    )


def get_rank_file_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def build_reference_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, get_rank_file_path().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
