"""Suffix order of a block of text by two-stage sorting."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    padded = np.r_[text, np.zeros(8, np.uint8)]
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(">u8").ravel().astype(np.uint64)


def _sorted_directly(starts: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of their first ``depth`` bytes; only ties are looked at further."""
    starts = starts[np.argsort(eight[starts], kind="stable")]
    key = eight[starts]
    group = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    for at in range(8, depth, 8):
        tied = np.r_[False, group[1:] == group[:-1]]
        tied[:-1] |= tied[1:]
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        part = starts[open_]
        key = eight[np.minimum(part + at, len(eight) - 1)] * (part + at < len(eight))
        order = np.lexsort((key, group[open_]))
        starts[open_], key, old = part[order], key[order], group[open_]
        # Group numbers only need to rise; positions serve, as they do not repeat.
        new = np.r_[True, (key[1:] != key[:-1]) | (old[1:] != old[:-1])]
        group = group * 0 + np.arange(len(group))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return starts


def suffix_order(text: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` (bytes) in the order of the first ``depth`` bytes from there on.

    Only suffixes that are smaller than their successor are sorted directly.
    Each other one follows from its successor: the buckets of first bytes are
    scanned in rising order, and every suffix found puts its predecessor, if
    that one is larger, next in the predecessor's bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    step = np.r_[np.sign(np.diff(text.astype(np.int16))), -1].astype(np.int8)
    # Within a run of equal bytes, the byte after the run decides.
    decides = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[decides] > 0
    direct = _sorted_directly(np.flatnonzero(smaller), eight, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = waiting[byte]
        last = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(last := last[last > 0] - 1) and len(last := last[text[last] == byte]):
            bucket.append(last)
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            cuts = np.searchsorted(text[before], np.arange(257))
            for larger in np.unique(first).tolist():
                waiting[larger].append(before[cuts[larger] : cuts[larger + 1]])
    return np.concatenate(out)


def common_with_previous(order: np.ndarray, eight: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes with the one before it; all must be that long."""
    same = np.r_[False, np.ones(max(0, len(order) - 1), bool)][: len(order)]
    for at in [*range(0, length - 8, 8), length - 8]:
        k = np.flatnonzero(same)
        same[k] = eight[order[k] + at] == eight[order[k - 1] + at]
    return same
