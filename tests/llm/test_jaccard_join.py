"""Groups of similar documents against a comparison of all pairs."""

import numpy as np
import pytest

from lyceum.llm import jaccard_join
from lyceum.llm.jaccard_join import similar_documents


def _set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _by_hand(docs):
    sets = [(d.doc_id, _set(d.text)) for d in docs]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    return sorted((str(d), len(s), str(ids[g])) for (d, s), g in zip(sets, group))


def _check(docs):
    got = similar_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == _by_hand(docs.collect())


def test_odd_documents(odd_docs, no_docs):
    _check(odd_docs)
    assert similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("frequent", [3, 32])
def test_copies_passages_and_chains(spark, monkeypatch, frequent):
    """With few codes counting as rare, most documents are crowded."""
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = np.random.default_rng(frequent)
    words = np.array([f"w{i}" for i in range(400)])
    passage = rng.choice(words, 60).tolist()
    texts = [rng.choice(words, rng.integers(1, 120)).tolist() for _ in range(40)]
    texts += [t[: len(t) // 2] + passage + t[len(t) // 2 :] for t in texts[:20]]
    base = rng.choice(words, 150).tolist()
    for _ in range(60):  # a large group of near copies of which many are too far apart for a direct link
        copy = list(base)
        for at in rng.integers(0, len(copy), rng.integers(0, 9)):
            copy[at] = str(rng.choice(words))
        texts.append(copy)
    chain = rng.choice(words, 100).tolist()
    for _ in range(25):  # each is a copy of the one before with a few words more cut off
        chain = [*chain[2:], str(rng.choice(words))]
        texts.append(chain)
    docs = spark.createDataFrame([(i * 7 % 1000, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    _check(docs)


def _sets(spark, sets):
    return spark.createDataFrame([(i, len(s), sorted(s)) for i, s in sets.items()], "set_id long, n_shingles long, codes array<long>")


def test_prefix_codes_are_dealt_out_once(spark, monkeypatch, capsys):
    """Also where they are too many to be sent to every task."""
    stored = []
    monkeypatch.setattr(jaccard_join, "stored", lambda df, purpose: stored.append(df) or df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shared = jaccard_join.shared_prefix_codes(_sets(spark, {1: {5, 6}, 2: {6, 7}, 3: {6, 7, 8}}).union(_sets(spark, {1: {5, 6}})))
        capsys.readouterr()
        shared.explain()
        plan = capsys.readouterr().out
        assert sorted((r.code, r.place, r.set_id, r.sets) for r in shared.collect()) == [(6, 0, 2, 3), (6, 0, 3, 3), (6, 1, 1, 3), (7, 1, 2, 2), (7, 1, 3, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(stored) == 1
    assert plan.count("Exchange") == 1


def test_pairs_too_far_apart_are_no_candidates(spark):
    """Sets 1 and 2 share just enough codes near their beginnings, but too late; 1 and 3 are similar."""
    one = set(range(0, 1000, 10))
    sets = _sets(spark, {1: one, 2: {c if 150 <= c <= 200 else c + 1 for c in one}, 3: one - {0, 500} | {3, 503}})
    shared = jaccard_join.shared_prefix_codes(sets)
    found = jaccard_join.prefix_candidates(shared, jaccard_join.stored(jaccard_join.prefix_lengths(shared, 85), "lengths"), 85)
    assert [(r.a, r.b) for r in found.collect()] == [(1, 3)]


def test_codes_that_end_alike(spark):
    """Such codes tell nothing before whole sets are compared, but lose no similar pair and link no other."""
    one = {i << 16 for i in range(100)}
    sets = _sets(spark, {1: one, 2: {c for c in one if c >> 16 != 7} | {-5}, 3: {c + (1 << 40) for c in one}, 4: set(range(100)), 5: set(range(50, 150))})
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (4, 5)], "a long, b long")
    assert sorted(map(tuple, jaccard_join.maybe_similar(pairs, sets, 85).collect())) == [(1, 2), (1, 3), (2, 3)]
    assert [tuple(r) for r in jaccard_join.similar(pairs, sets, 85).collect()] == [(1, 2)]
