import numpy as np
import xxhash

from lyceum.llm.components import components
from lyceum.llm.near_dedup import _stars, near_copies, simhash, trie_pairs
from lyceum.llm.simhash import fingerprint_edits, near_fingerprints


def _by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(odd_docs):
    docs = odd_docs.where("doc_id is not null")
    prints = {d.doc_id: _by_hand(d.text) for d in docs.collect()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    got = near_copies(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(d, f"{p:016x}", group[d]) for d, p in prints.items()}


def test_null_ids_and_empty_tables(odd_docs, no_docs):
    assert near_copies(odd_docs).count() == odd_docs.count()
    assert near_copies(no_docs).count() == 0
    assert simhash(None) == simhash(b" \t") == 0


def test_trie_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(8))]))
    want = {tuple(p) for p in np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 2, 1)).tolist()}
    got = [p for i, j in trie_pairs(codes, np.array([0]), np.array([len(codes)]), 0, 2) for p in zip(i.tolist(), j.tolist())]
    assert set(got) == want and len(got) == len(want)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_edits_follow_the_next_document(odd_docs, no_docs):
    import hashlib

    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [d.text or "" for d in sorted(docs.collect(), key=lambda d: -d.doc_id)]
    want = [hashlib.sha256((t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode()).hexdigest() for t, n in zip(texts, texts[1:] + texts[:1])]
    got = fingerprint_edits(docs).orderBy("doc_id", ascending=False).collect()
    assert [r.edited_sha256 for r in got] == want and [r.n_chars for r in got] == [len(t) for t in texts]
    assert fingerprint_edits(odd_docs).count() == odd_docs.count() and fingerprint_edits(no_docs).count() == 0


def test_block_tables_find_all_near_fingerprints(spark):
    rng = np.random.default_rng(2)
    base = int.from_bytes(rng.bytes(16))
    prints = [base ^ sum(1 << int(b) for b in rng.choice(128, n, replace=False)) for n in range(12) for _ in range(4)]
    table = spark.createDataFrame([(i, f"{p:032x}") for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    got = {(r.query_id, r.doc_id, r.bits) for r in near_fingerprints(table.where("doc_id < 9"), table, 6).collect()}
    assert got == {(i, j, (a ^ b).bit_count()) for i, a in enumerate(prints[:9]) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 6}


def test_groups_within_one_block_equal_brute_force():
    for seed in (0, 1, 179, 270):  # in the last two, groups that have merged before meet others again
        steps = np.uint64(1) << np.random.default_rng(seed).integers(0, 43, 600, dtype=np.uint64)
        codes = np.unique(np.bitwise_xor.accumulate(steps)[::2])
        near = np.bitwise_count(codes[:, None] ^ codes) <= 2
        group = np.arange(len(codes))
        while (group != (least := np.where(near, group, len(codes)).min(axis=1))).any():
            group = least
        linked, first = (x.tolist() for x in _stars(codes, 21, 2))
        assert [dict(zip(linked, first)).get(i, i) for i in range(len(codes))] == group.tolist()
