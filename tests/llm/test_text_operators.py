"""Text operators against brute force, on small made-up texts and odd rows."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import landml.llm.simhash as simhash_module
import landml.llm.toxicity as toxicity_module
from landml.llm.contamination import drop_contaminated, find_contamination
from landml.llm.lines import drop_shared_lines
from landml.llm.packing import pack
from landml.llm.quality import keep_good_documents, kth_greatest, resample
from landml.llm.repeats import remove_repeats
from landml.llm.simhash import keep_first_copies, near_duplicates, trie_join
from landml.llm.suffixes import suffix_order, words_at
from landml.llm.token_counts import count_tokens
from landml.llm.toxicity import ExampleIndex, learn, score_toxicity, text_terms

SCHEMA = "doc_id bigint, text string, source string, score string, row string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edits, repeats inside a text, nulls, repeated and missing ids, odd characters."""
    base = [prose(i, 60) for i in range(8)]
    texts = [*base, base[0], base[1] + " more", "x" * 450, (base[2] + "\n") * 3, "", None, "  \n\t ", "é日😀 <|endoftext|>  \n a", "a\0b" * 60]
    found = [(i, t, f"s{i % 3}", "s", "r") for i, t in enumerate(texts)]
    return [*found, (3, base[3], None, None, None), (3, base[4], "s1", None, None), (None, base[5], "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))


def test_repeated_strings_go(docs, rows, empty):
    seen, expected = set(), []
    for i, text in ordered(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            gone[k : k + 100] |= window in seen
            seen.add(window)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected.append((i, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    got = [(*r[:5], bytes(r[5])) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffix_order(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    data = text.tobytes()
    starts = [data[i : i + 100].ljust(100, b"\0") for i in suffix_order(text, words_at(text), 100)]
    assert len(starts) == 700 and starts == sorted(starts)


def simhash(text):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, empty):
    want = ordered(rows)
    fps = [simhash(t) for _, t in want]
    first = list(range(len(want)))
    for _ in want:
        for a, b in itertools.combinations(range(len(want)), 2):
            if (fps[a] ^ fps[b]).bit_count() <= 3:
                first[a] = first[b] = min(first[a], first[b])
    expected = [(i, f"{fp:016x}", want[k][0]) for (i, _), fp, k in zip(want, fps, first, strict=True)]
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == sorted(expected, key=repr)
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(first))
    assert near_duplicates(empty).count() == 0


def test_trie_join_finds_all_near_pairs():
    random_ = np.random.default_rng(5)
    base = random_.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base ^ (np.uint64(1) << random_.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << np.uint64(5))
    fps = np.unique(np.r_[base, near])
    got = {(min(a, b), max(a, b)) for i, j in trie_join(fps, 3) for a, b in zip(i, j, strict=True) if a != b}
    far = np.bitwise_count(fps[:, None] ^ fps[None, :])
    assert got == set(zip(*np.nonzero(np.triu(far <= 3, 1)), strict=True))


@pytest.mark.parametrize("points_per_task", [16, 0.001])
def test_links_connect_near_points_across_tasks(spark, monkeypatch, points_per_task):
    monkeypatch.setattr(simhash_module, "SUBTREE", points_per_task)
    random_ = random.Random(3)
    fps = [random_.getrandbits(64) for _ in range(150)]
    fps += [f ^ sum(1 << b for b in random_.sample(range(64), 1 + i % 4)) for i, f in enumerate(fps)]
    near = [(a, b) for a, b in itertools.combinations(range(300), 2) if (fps[a] ^ fps[b]).bit_count() <= 3]
    signed = [(f - (1 << 64) if f >> 63 else f, i) for i, f in enumerate(fps)]
    found = simhash_module.link_fingerprints(spark.createDataFrame(signed, "fp bigint, node bigint"), 3).collect()
    assert {(min(r), max(r)) for r in found} == set(near)


def test_token_counts_equal_the_library(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    got = count_tokens(docs, path, limit=100).collect()
    assert sorted((tuple(r[:3]) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    assert count_tokens(empty, path).count() == 0


def test_shared_lines_go_but_for_the_first(spark, docs, empty):
    # Made-up pages: "menu" is on four sites, "local" on one, though often.
    pages = [(i, f"menu\nown {i}\n\nlocal" if i % 4 == 0 else f"menu \r\nown {i}", f"s{i % 4}", None, None) for i in range(12)]
    cleaned, n = drop_shared_lines(spark.createDataFrame(pages, SCHEMA), min_sites=4)
    got = {r.doc_id: (r.text, r[n]) for r in cleaned.collect()}
    assert got[0] == ("menu\nown 0\n\nlocal", 0)
    assert got[4] == ("own 4\n\nlocal", 1) and got[5] == ("own 5", 1)
    same, _ = drop_shared_lines(docs)
    assert sorted(map(tuple, same.select(docs.columns).collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
    assert drop_shared_lines(empty)[0].count() == 0


def test_lines_are_compared_without_the_white_space_around_them(spark):
    # Made-up pages that indent the same line in different ways.
    pages = [(i, f"own {i}\n{indent}menu{end}", f"s{i}", None, None) for i, (indent, end) in enumerate([("", ""), ("\t", "\r"), ("  ", " "), ("\t ", "\t")])]
    cleaned, n = drop_shared_lines(spark.createDataFrame(pages, SCHEMA), min_sites=4)
    assert sorted((r.doc_id, r[n]) for r in cleaned.collect()) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_edited_copies_of_items_are_found(spark, docs, empty):
    items = [(i, " ".join(f"w{i}x{k}" if k % 3 else WORDS[k % 17] for k in range(30))) for i in range(6)]
    edited = []
    for i, text in items:
        words = text.split()
        words[7], words[20] = "changed", "also changed"
        del words[13]
        edited.append((i, prose(i, 50) + " " + " ".join(words).upper() + " " + prose(i + 9, 50)))
    table = spark.createDataFrame([*items, (None, "a b c d"), (9, None), (10, "a b")], "item_id bigint, text string")
    found = find_contamination(spark.createDataFrame(edited, "row bigint, text string"), table).collect()
    assert sorted((r.row, r.item_id) for r in found) == [(i, i) for i in range(6)]
    assert all(0.7 < r.score < 1 for r in found)
    kept = drop_contaminated(docs, table)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
    assert drop_contaminated(empty, table).count() == 0 and drop_contaminated(docs, table.limit(0)).count() == docs.count()


@pytest.mark.parametrize("first, last", [(0x4E00, 0x5200), (0x3041, 0x3096), (0x0E01, 0x0E2E)])
def test_items_without_spaces_are_found(spark, first, last):
    # Made-up strings of Chinese, Japanese and Thai letters.
    draw = random.Random(first)

    def letters(n):
        return "".join(chr(draw.randint(first, last)) for _ in range(n))

    items = [(i, f"{letters(20)}\u3002{letters(15)}") for i in range(5)]
    pages = [(i, f"{letters(200)}\uff0c{text[:12]}{letters(1)}{text[13:]}{letters(200)}") for i, text in items]
    pages += [(i, letters(400)) for i in range(5, 40)]
    found = find_contamination(spark.createDataFrame(pages, "row bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.row, r.item_id) for r in found.collect()) == [(i, i) for i in range(5)]


def test_packing_keeps_every_character_and_no_conflict(docs, rows, empty):
    pieces = pack(docs, capacity=300, with_text=True).collect()
    assert sum(r.n_chars for r in pieces) == sum(len(t or "") for _, t, *_ in rows)
    assert all(len(r.text) == r.n_chars for r in pieces)
    by_id = {i: (t, s) for i, t, s, *_ in rows if i not in (None, 3)}
    for _, group in itertools.groupby(sorted(pieces, key=lambda r: r.sequence_id), key=lambda r: r.sequence_id):
        group = list(group)
        known = [by_id[r.doc_id] for r in group if r.doc_id in by_id]
        assert sum(r.n_chars for r in group) <= 300
        assert len({s for _, s in known}) == len(known)
        assert sorted(r.place for r in group) == list(range(len(group)))
    whole = {r.doc_id: r.text for r in pieces if r.first_char == 0 and r.n_chars == len(by_id.get(r.doc_id, ("", ""))[0] or "")}
    assert all(by_id[i][0] in (t, None) for i, t in whole.items() if i in by_id)
    assert pack(empty).count() == 0


def test_resampling_keeps_good_documents(spark, docs, empty):
    # Made-up documents: good ones are prose, junk is symbols or one word over and over.
    junk = [f"%%% {w}$$$ &&&{w} " * 30 for w in WORDS] + [f"{w} " * 100 for w in WORDS]
    names = [a + b for a in WORDS for b in WORDS]
    texts = [" ".join(random.Random(i).sample(names, 80)) for i in range(300)] + junk
    many = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(len(texts)) if i % 2] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    kept = keep_good_documents(many, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == many.columns
    assert len(ids & set(range(300))) >= 297 and len(ids - set(range(300))) <= 3
    # A smaller draw takes the greatest ratios, but for the noise, which rarely passes 10.
    scored, drawn = resample(many, labels, keep=50)
    ratios = sorted((r.log_ratio for r in scored.collect()), reverse=True)
    few = [r.log_ratio for r in scored.where(drawn).collect()]
    assert len(few) == 50 and min(few) > ratios[49] - 20 and ratios[0] > ratios[100] > ratios[200]
    assert keep_good_documents(docs, labels.limit(0)).count() == docs.count()
    assert keep_good_documents(empty, labels).count() == 0


def test_kth_greatest(spark):
    values = np.random.default_rng(2).standard_normal(3_000).round(2)
    keys = spark.createDataFrame([(float(v),) for v in values], "key double")
    for k in (1, 17, 1_500, 2_999):
        assert kth_greatest(keys, k, bins=8, few=50) == np.sort(values)[-k]
    assert kth_greatest(keys, 5_000) == -np.inf


@pytest.mark.parametrize("words_in_use", [40, 4_000])
def test_nearest_examples_are_exact(monkeypatch, words_in_use):
    """The index finds the same cosines as whole TF-IDF vectors compared one by one."""
    monkeypatch.setattr(toxicity_module, "BLOCK", 32)
    choice = random.Random(words_in_use)
    names = [f"{a}{b}{c}{d}" for a, b, c, d in itertools.product("bcdfghklmn", "aeiou", "bdgklmnprs", "aeiouyw")]
    names = choice.sample(names, min(words_in_use, len(names)))
    texts = [" ".join(choice.choices(names, k=choice.randint(1, 120))) for _ in range(900)] + ["", None]
    seen = sorted({t for text in texts for t in text_terms(text)})
    weights = {t: 0.5 + choice.random() * choice.choice([1, 10]) for t in seen}
    place = {t: k for k, t in enumerate(weights)}

    def vector(text):
        v = np.zeros(len(seen))
        v[[place[t] for t in text_terms(text) if t in place]] = 1
        v *= list(weights.values())
        return v / (np.linalg.norm(v) or 1)

    index = ExampleIndex(weights, list(range(len(texts))), [k % 2 for k in range(len(texts))], [np.flatnonzero(vector(t)) for t in texts])
    held = np.array([vector(t) for t in texts])
    for query in [*texts[:20], *(" ".join(choice.choices(names, k=30)) + " unknownword" for _ in range(20))]:
        found, cosines = index.closest(index.terms(query))
        all_cosines = held @ vector(query)
        best = np.sort(all_cosines)[::-1][:15]
        assert np.allclose(cosines, best[best > 1e-12])
        assert np.allclose(all_cosines[index.ids[found]], cosines)


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up texts; "vile" and "awful" stand for abuse.
    texts = [prose(i, 50) + (" vile awful" if i % 4 == 0 else "") for i in range(400)]
    many = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    index = learn(many, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(many, index).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    odd = score_toxicity(docs, index).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score_toxicity(empty, learn(empty, labels)).count() == 0
