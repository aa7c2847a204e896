"""Collocations against counting every phrase in plain Python, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from landml.llm.collocations import PART, _parts, collocations, suffix_leaves


def counted(rows):
    n, f = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f.update((lang or "und", *words[i : i + k]) for i in range(len(words) - k + 1))
    return n, f


def expected(rows, least, inside, top):
    n, f = counted(rows)
    common = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    longest = Counter()
    for p, a in common.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                part = (p[0], *p[i : i + k])
                longest[part] = max(longest[part], a)
    found = []
    for (lang, *w), a in common.items():
        if 100 * longest[lang, *w] >= inside * a:
            continue
        cuts = [(2_000_000 * a // (f[lang, *w[:k]] + f[lang, *w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(w).encode(), f[lang, *w[:k]], f[lang, *w[k:]]))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return out


def made_up_rows():
    draw = np.random.default_rng(5)
    vocabulary = ["the", "New", "york", "Über", "a\x00b", "x-y", "\U0001f600", "river", "Bank", "of", " "]
    rows = []
    for i in range(300):
        words = draw.choice(vocabulary, int(draw.integers(0, 60)), p=np.arange(11, 0, -1) / 66)
        gaps = draw.choice([" ", "  ", "\t", ", ", ".", "\n", " \r\n "], len(words), p=[0.7, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append((["en", "de", None, "und"][i % 4], "".join(w + g for w, g in zip(words, gaps, strict=True))))
    return rows + [("en", None), ("de", ""), ("en", " .,\n"), ("en", "of the river bank " * 400), rows[0], rows[0]]


@pytest.mark.parametrize("group_leaves", [1 << 20, 200])
def test_counts_and_ranks_equal_brute_force(spark, group_leaves):
    rows = made_up_rows()
    table = spark.createDataFrame([(t, k, "x", 0) for k, t in rows], "text string, lang string, phrase string, n int")
    got = collocations(table, least=5, inside=80, top=40, group_leaves=group_leaves).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 5, 80, 40))
    assert len(got) > 60


def test_no_rows_and_no_words(spark):
    table = spark.createDataFrame([(None, None), ("en", " ")], "lang string, text string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = "one two three. " * (PART // 5)
    parts = list(_parts([text, None, "end"]))
    assert len(parts) > 2 and b"".join(t for p in parts for t in p) == (text + "end").encode()
    counts = Counter()
    for part in parts:
        words, leaves, n = suffix_leaves(part)
        names = [b"", *words.to_pylist()]
        counts.update({tuple(names[w] for w in leaf): int(k) for leaf, k in zip(leaves.T, n, strict=True)})
    assert counts[b"one", b"two", b"three", b""] == PART // 5
