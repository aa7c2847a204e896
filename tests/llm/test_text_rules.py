"""Text measures against plain Python, and limits that follow the documents; all texts are made up."""

import re
from collections import Counter

import numpy as np

from landml.llm.text_rules import judged

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, n int"


def counted(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    starts = range(len(words) - 7)
    times = Counter(tuple(words[i : i + 8]) for i in starts)
    repeated = {i + k for i in starts if times[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    words = ["a", "über", "\U0001f600", "x&y", "line", "|", "\x00", "a b", "end."]
    texts = [None, "", " \n\t\n", "one", "a b c d e f g h", "a b c d e f g h " * 2, "  x" * 30, "same line\nsame line\n same line\nsame line"]
    for size in [7, 8, 9, 15, 16, 17, 40, 400, 3_000]:
        for variety in (2, 9):
            gaps = draw.choice([" ", "\n", "\r\n", "\t "], size, p=[0.8, 0.1, 0.05, 0.05])
            texts.append("".join(w + g for w, g in zip(draw.choice(words[:variety], size), gaps, strict=True)))
    block = " ".join(map(str, range(50)))
    texts += [block + " " + " ".join(map(str, range(30, 300))), block + " x " + block]
    rows = [(i if i else None, t, ["en", None][i % 2], "s", "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:7] for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: counted(r[1]) for r in rows}


def sentence(draw, long, marks=0):
    words = ["".join(draw.choice(list("abcdefgh"), int(draw.integers(long - 1, long + 2)))) for _ in range(60)]
    return " ".join(words) + " #" * marks


def test_limits_follow_language_and_source(spark):
    draw = np.random.default_rng(6)
    rows = [(i, sentence(draw, 4), "en", "news") for i in range(150)]
    rows += [(1_000 + i, sentence(draw, 12), "de", "law") for i in range(150)]
    # Long words are usual for one of these sources only; a new source is held to its language.
    rows += [(2_000, sentence(draw, 12), "en", "news"), (2_001, sentence(draw, 12), "de", "law"), (2_002, sentence(draw, 12), "en", "new")]
    rows += [(2_003, sentence(draw, 4), "en", "new"), (2_004, sentence(draw, 4, 40), "en", "news"), (2_005, sentence(draw, 4), None, None)]
    rows += [(2_006, "too short", "en", "news"), (2_003, rows[0][1], "en", "new")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    dropped = sorted(r.doc_id for r in judged(table).where("not kept").collect())
    assert dropped == [2_000, 2_002, 2_004, 2_006]
    assert judged(table).count() == len(rows)
    assert judged(table.limit(0)).count() == 0
