"""Vector and chat operators against brute force, on small made-up rows."""

import numpy as np
import pytest

from landml.llm import chat
from landml.llm.components import connected_components, local_roots
from landml.llm.vectors import best_caps, code_size, near_duplicate_vectors


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_vectors_link_within_their_label(spark):
    draw = np.random.default_rng(3)
    centers = draw.standard_normal((60, 32))
    close = centers[:20] + 0.08 * draw.standard_normal((20, 32))
    vectors = np.r_[centers, close, centers[:5]].astype(np.float32)
    labels = [int(i % 60 % 3) for i in range(len(vectors))]
    odd = [(None, labels[0]), ([], 0), ([0.0] * 32, 0), ([float("nan")] * 32, 0), ([None] * 32, 0), (centers[0].tolist(), None), ([1.0, 2.0], 0)]
    rows = [(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(1_000 + i, v, k, "x") for i, (v, k) in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, n_links string")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    roots = local_roots(len(vectors), *np.nonzero(near))
    expected = [(i, int(near[i].sum()), int(roots[i]), bool(roots[i] == i)) for i in range(len(vectors))]
    expected += [(1_000 + i, 0, 1_000 + i, True) for i in range(len(odd))]
    assert near.sum() > 10
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == expected
    twice = near_duplicate_vectors(table.unionByName(table.where("vec_id = 59"))).where("vec_id = 59").collect()
    assert [r.n_links for r in twice] == [expected[59][1] + 1] * 2
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def close_pairs(n, dims):
    """Random unit vectors, and one at a cosine of 0.98 to each."""
    one, other = np.random.default_rng(dims).standard_normal((2, n, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    return one, 0.98 * one + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)


def test_no_vector_of_a_large_label_is_left_out(spark):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate(close_pairs(1_000, 64)))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = near_duplicate_vectors(table, least=0.9799).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 1, i % 1_000) for i in range(2_000)}


@pytest.mark.parametrize("dims", [2, 64])
@pytest.mark.parametrize("most", [10_000, 1_000_000])
def test_close_vectors_share_caps(dims, most):
    one, other = (best_caps(v, *code_size(most)) for v in close_pairs(2_000, dims))
    assert (one[:, :, None] == other[:, None, :]).any(axis=(1, 2)).mean() > 0.999


def talk(spark, turns):
    return spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")


def test_roles_are_recovered_and_rendered(spark):
    # Made-up chats; some speaker markers are missing, some stand in the text.
    turns = [(c, t, ("Human", "gpt")[t % 2], "What is it?" if t % 2 == 0 else "It is an answer of some length, with details.") for c in range(40) for t in range(6)]
    turns += [(99, 0, None, "User: What is that?"), (99, 1, None, "It is an answer of some length, with details."), (99, 2, "human", None)]
    got = chat.render_chats(talk(spark, turns)).where("conv_id = 99").orderBy("turn").collect()
    assert [r.role for r in got] == ["user", "assistant", "user"]
    assert got[0].rendered == "<|user|>\nWhat is that?\n" and got[2].rendered == "<|user|>\n\n"
    assert chat.render_chats(talk(spark, turns[:0])).count() == 0


def test_named_roles_stay(spark):
    # Made-up chats: all but the last alternate strictly.
    turns = [(c, t, ("user", "assistant")[t % 2], "Fine.") for c in range(400) for t in range(6)]
    last = ["user", "assistant", "assistant", "system", "user", "user"]
    turns += [(999, t, role, "Fine.") for t, role in enumerate(last)]
    turns += [(1_000, 0, "user", "Fine."), (1_000, 1, "user", "Assistant: Fine."), (1_000, 2, "user", "Fine.")]
    got = chat.render_chats(talk(spark, turns)).where("conv_id >= 999").orderBy("conv_id", "turn").collect()
    assert [r.role for r in got] == [*last, "user", "assistant", "user"]


def test_texts_of_several_speakers_are_cut(spark):
    # Made-up chats.
    turns = [
        (1, 0, None, "User: hi\nAssistant: hello\nthere\n\nHuman: bye"),
        (1, 1, "assistant", "Parts:\nModel: small\nA: one"),
        (2, 0, "user", "Why?\nAssistant: So."),
        (2, 0, "user", "Why?\nAssistant: So."),
        (3, None, "user", "Q: Who?\r\nA: Me."),
    ]
    got = chat.render_chats(talk(spark, turns)).orderBy("conv_id", "turn", "place").collect()
    assert [(r.conv_id, r.turn, r.place, r.rendered) for r in got] == [
        (1, 0, 0, "<|user|>\nhi\n"),
        (1, 0, 1, "<|assistant|>\nhello\nthere\n"),
        (1, 0, 2, "<|user|>\nbye\n"),
        (1, 1, 0, "<|assistant|>\nParts:\nModel: small\nA: one\n"),
        (2, 0, 0, "<|user|>\nWhy?\n"),
        (2, 0, 1, "<|assistant|>\nSo.\n"),
        (2, 0, 2, "<|user|>\nWhy?\n"),
        (2, 0, 3, "<|assistant|>\nSo.\n"),
        (3, None, 0, "<|user|>\nWho?\n"),
        (3, None, 1, "<|assistant|>\nMe.\n"),
    ]


def test_long_conversations_decode_as_a_whole(spark, monkeypatch):
    turns = [(1, t, None if t % 3 else ("user", "assistant")[t // 3 % 2], "Why?" if t % 4 else "Because of this and that, mostly.") for t in range(50)]
    turns += [(None, None, "odd", "x"), (None, None, "odd", "x")]
    whole = sorted(map(tuple, chat.render_chats(talk(spark, turns)).collect()), key=repr)
    monkeypatch.setattr(chat, "BLOCK_TURNS", 4)
    assert sorted(map(tuple, chat.render_chats(talk(spark, turns)).collect()), key=repr) == whole
    assert len(whole) == 52
