from collections import Counter, defaultdict

from lyceum.llm.line_dedup import dedup_lines
from lyceum.llm.mixing import apportion, capped_targets, mix_sources
from lyceum.llm.sharding import regular_tree, shard_documents, shard_of


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_lines_equal_brute_force(spark):
    base = "a quiet river meets the sea"
    lines = [base, base[1:], base[:-1], base + "s", base.replace("q", "Q"), base.replace("river", "rivers"), "short", "Short", "another line altogether, yes", base[:9] + base[10:]]
    lines += [base[:i] + "#" + base[i + 1 :] + "!" * (i % 3) for i in range(0, 27, 4)]
    for edits in (1, 2):
        near = lambda a, b: a == b or min(len(a), len(b)) >= 20 and _edits(a, b) <= edits
        group = list(range(len(lines)))
        for _ in lines:
            group = [min(group[j] for j, b in enumerate(lines) if near(a, b)) for a in lines]
        docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
        for crowd in (256, 1):
            got = {r.doc_id: r.lines_dropped for r in dedup_lines(docs, edits=edits, crowd=crowd).collect()}
            assert got == {i: int(g != i) for i, g in enumerate(group)}


def test_blank_lines_stay(spark):
    texts = ["One paragraph here.\r\n\r\nThe shared second one.\r", "Another paragraph.\r\n\r\nThe shared second one.\r\n\t\r\nEnd."]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: "Another paragraph.\r\n\r\n\t\r\nEnd."}


def test_odd_lines(odd_docs, no_docs):
    got = dedup_lines(odd_docs).collect()
    assert len(got) == odd_docs.count() and dedup_lines(no_docs).count() == 0
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].text is None and by_id[2].text == " \n\t " and by_id[6].lines_dropped == 1
    assert by_id[5].lines_dropped == 0 and by_id[11].lines_dropped == 400


def test_highest_quotients():
    def by_hand(weights, blocks):
        won = [0] * len(weights)
        for _ in range(blocks):
            won[max(range(len(weights)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
        return won

    for weights in ([5, 2, 1], [1, 1, 1, 1], [0, 3, 100], [53, 24, 23]):
        for blocks in (0, 1, 2, 7, 50, 333):
            assert apportion(weights, blocks) == by_hand(weights, blocks)
    assert capped_targets([10, 100, 100], [5, 2, 1], 1.5, 2) == [20, 196 + 2 / 3, 98 + 1 / 3]


def test_mix_keeps_targets_and_limits(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "s%d" % (i % 5 % 4), "w " * (i % 90)) for i in range(2000)], "doc_id long, source string, text string")
    got = mix_sources(docs, shard_words=9000).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(7), shard_words=9000).collect())
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.target, r.source_size] += r.taken
    assert all(abs(n - target) < 200 for (target, _), n in taken.items())
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0


def test_shards(spark, odd_docs, no_docs):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "cast(null as string) text")
    rows = shard_documents(keys, regular_tree(24)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and r.size == 8
    assert all(sorted(s) == list(range(len(s))) and 650 < len(s) < 1020 for s in slots.values()) and len(slots) == 24
    heavy = [leaf._replace(weight=3.0) if leaf.shard == 0 else leaf for leaf in regular_tree(4)]
    share = shard_of(keys, "doc_id", heavy, "shard").where("shard = 0").count() / 20000
    assert abs(share - 0.5) < 0.02
    assert shard_documents(odd_docs, regular_tree(3)).count() == odd_docs.count() and shard_documents(no_docs, regular_tree(3)).count() == 0
