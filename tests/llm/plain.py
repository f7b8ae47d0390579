"""Naive reference implementations used to verify the text operators."""

from __future__ import annotations

import base64
import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def evaluate_url_rules(url: str | None, rules: Iterable[tuple[str, str, str]]) -> tuple:
    """Check every rule and return the host, path, most specific matching rule and verdict."""
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.translate(_LOWER), slash + rest
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def find_secret_spans(text: str | None, rules: Sequence) -> list[tuple[str, int, int]]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = split_words((text or "").translate(_LOWER))
    starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else ()
    shingles = [" ".join(tokens[start : start + shingle_size]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each key to its component's minimum key by comparing all unsigned fingerprint pairs."""
    keys, component_ids = sorted(fingerprints), {}
    values = np.array([fingerprints[key] for key in keys], np.uint64)
    for start, key in enumerate(keys):
        frontier = [start]
        while frontier:
            if keys[index := frontier.pop()] not in component_ids:
                component_ids[keys[index]] = key
                distances = np.bitwise_count(values ^ values[index])
                frontier.extend(np.flatnonzero(distances <= max_distance))
    return component_ids


def load_tiktoken_encoding(path: str, pattern: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def get_sequence_lengths(packed_chunks: Iterable, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting its chunks are contiguous and fit capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(lengths.values(), default=0) <= capacity
    return list(lengths.values())
