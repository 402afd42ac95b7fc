"""Exact copies, near copies, repeated passages and near vectors against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from songhouse.llm import exact_dedup, minhash, passages, vectors
from songhouse.llm.components import connected_components


def test_exact_copies_match_sql(spark, small_dir, sql):
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, small_dir).collect()), key=repr) == sql(exact_dedup.EXACT_COPIES_SQL)


def test_perfect_hash_fills_every_slot_once():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(3000)), np.uint8).reshape(-1, 32).copy()
    _, slots = exact_dedup.build_perfect_hash(digests)
    assert sorted(slots) == list(range(3000))


def test_texts_outside_the_history_are_grouped_among_themselves(spark):
    known = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    new = spark.createDataFrame([(7, "a"), (8, "c"), (9, "c")], "doc_id bigint, text string")
    found = exact_dedup.resolve_copies(exact_dedup.digests_of(new), exact_dedup.index_history(exact_dedup.digests_of(known)))
    assert {r.id: r.winner for r in found.collect()} == {7: 1, 8: 9, 9: 9}


def test_copies_on_both_sides_of_the_history(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 7)
    monkeypatch.setattr(exact_dedup, "ROWS_PER_LOOKUP", 20)
    texts = {i: "hot" if i % 3 == 0 else str(i % 70 if i % 2 else i) for i in range(-100, 200)}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.find_exact_copies(docs).collect()}
    assert found == {(i, max(groups[text]), len(groups[text])) for i, text in texts.items()}


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in exact_dedup.find_exact_copies(odd_docs).collect()}
    assert (rows[0].keep_id, rows[5].keep_id, rows[5].group_size, rows[None].kept) == (1, 7, 3, True)
    assert exact_dedup.find_exact_copies(no_docs).count() == 0


def brute_classes(rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else {}
        sets.append({(g, i) for g, n in grams.items() for i in range(n)})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if (rows[a][1] or "") == (rows[b][1] or "") or shared and shared / len(sets[a] | sets[b]) >= 0.8:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for row, g in zip(rows, group):
        ids[g].append(row[0])
    return sorted((row[0] is None, row[0] or 0, min((i for i in ids[g] if i is not None), default=None)) for row, g in zip(rows, group))


def test_near_copies_match_brute_force(odd_docs, odd_documents, no_docs):
    found = minhash.near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.class_id) for r in found) == brute_classes(odd_documents)
    assert minhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("block", [512, 8])
def test_every_family_in_a_large_bucket_is_linked(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    template = np.arange(70)
    sets = []
    for text in range(36):  # pairs share 90 of 110 elements, other texts 70 of 130
        own = [*range(1000 + text // 2 * 20, 1020 + text // 2 * 20), *range(5000 + text * 10, 5010 + text * 10)]
        sets.append((f"t{text:02}", np.append(template, own).astype("<u4").tobytes()))
    shared = spark.createDataFrame([(1, node, len(sets)) for node, _ in sets], "bucket bigint, node string, size bigint")
    found = minhash.link_texts(shared, spark.createDataFrame(sets, "node string, elements binary")).collect()
    assert {r.node: r.component for r in found} == {f"t{i + 1:02}": f"t{i:02}" for i in range(0, 36, 2)}


def test_signatures_estimate_weighted_similarity():
    shared, own = np.arange(1, 601, dtype=np.uint64), np.arange(1000, 1400, dtype=np.uint64)
    elements = minhash.mix(np.concatenate([shared, own[:200], shared, own[200:]]))
    rows = np.repeat([0, 1], 800)
    a, b = minhash.dart_signatures(rows, elements, 2, 4000)
    assert abs((a == b).mean() - 0.6) < 0.04


def brute_passages(rows):
    seen, out = set(), []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        out.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return sorted(out, key=repr)


def test_repeated_passages_match_brute_force(odd_docs, odd_documents, no_docs):
    found = passages.remove_repeated_passages(odd_docs).collect()
    assert sorted(map(tuple, found), key=repr) == brute_passages(odd_documents)
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_passages_around_a_common_phrase_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECES_PER_AUTOMATON", 10)
    phrase = [f"p{i}" for i in range(12)]
    rows = []
    for i in range(60):  # every third text has the words after the phrase in common with the text before
        after = [f"z{i - (i % 3 == 1)}_{k}" for k in range(14)]
        rows.append((i, " ".join([f"a{i}_{k}" for k in range(15)] + phrase + after), "s"))
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted(map(tuple, found), key=repr) == brute_passages(rows)
    assert sum(r.n_removed > 0 for r in found) == 20


def test_pieces_of_one_anchor_are_dealt_to_many_automata(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECES_PER_AUTOMATON", 50)
    pieces = [(7, str(i), " ".join([f"w{i}", *"abcdefghijklmnopqrs", f"v{i // 2}"]).encode(), (i, i, 0), 1) for i in range(1000)]
    schema = "anchor bigint, digest string, piece binary, first struct<first_id: bigint, node: bigint, place: bigint>, copies bigint"
    dealt = passages.deal_pieces(spark.createDataFrame(pieces, schema)).collect()
    assert len(dealt) == 2000 and max(Counter(r.automaton for r in dealt).values()) < 50
    assert len({(r.piece, r.automaton) for r in dealt}) == len({r.piece for r in dealt}) == 1500


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    data = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=16) * (0.02 if i < 60 else 2)], i % 2) for i in range(90)]
    data += [(90, data[0][1], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [float("nan")] * 16, 0), (94, data[0][1], None), (95, [1.0, None], 1)]
    found = vectors.near_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int")).collect()
    units = np.array([r[1] for r in data[:91]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in data[:91]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    links = {i: int(n) for i, n in enumerate(near.sum(1))} | dict.fromkeys(range(91, 96), 0)
    assert {r.vec_id: r.n_links for r in found} == links
    assert all(r.component_id == r.vec_id for r in found if not r.n_links)


@pytest.mark.parametrize("order", [[0, 1], [1, 0]])
def test_crossed_vectors_are_linked_in_one_bucket(order):
    ids, units, copies = np.array([4, 9])[order], np.ones((2, 1)), np.ones(2, np.int64)
    codes = np.array([[[1, 2]], [[2, 1]]])[order]
    counts = vectors.compare_block(ids, units, copies, codes, 0, 1, np.zeros(2, int), 0.98)[0]
    turned = (ids[::-1], units, copies, codes[::-1])
    again = vectors.compare_block(*turned, 0, 2, np.zeros(2, int), 0.98)[0]
    assert (counts + again[::-1]).tolist() == [1, 1]


@pytest.mark.parametrize("links,expected", [([(1, 2), (3, 2), (3, 9), (7, 8)], {2: 1, 3: 1, 9: 1, 8: 7}), ([(i, i + 1) for i in range(40)], {i: 0 for i in range(1, 41)})])
def test_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == expected
