"""Brute-force reference implementations of the operators, in plain Python."""

import re
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from paylens.llm.tokens import get_tokenizer_path


def words(text):
    return (text or "").encode().lower().split()


@cache
def _tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def token_ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def without_repeats(texts, size, keep_first):
    """Remove repeated substrings from texts given in corpus order.

    Yield each text's byte count, removed byte count, removed span count and remaining bytes.
    """
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[pos : pos + size] for pos in range(len(text) - size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for text, doc_windows in zip(texts, windows):
        removal_mask = bytearray(len(text))
        for pos, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[pos : pos + size] = b"\1" * size
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield len(text), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), remaining


def shingles(text, size):
    tokens = words(text)
    return {
        tuple(tokens[pos : pos + size])
        for pos in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def near_duplicate_groups(rows, shingle_size):
    """Yield each row's id, its shingle count and the smallest id in its connected component."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[index][0] for index in group if rows[index][0] is not None]
        yield doc_id, len(doc_shingles), min(ids, default=None)


def contamination(text, items):
    """Return a text's word count, matched positions, matched item ids and contamination flag."""

    def tokenize(value):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower()))

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), 13)
        ngrams = {item[pos : pos + width] for pos in range(len(item) - width + 1)} - {
            ()
        }
        for pos in range(len(tokens) - width + 1):
            if tokens[pos : pos + width] in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(tokens),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )
