"""The audit against filters applied one after another, document by document."""

from itertools import permutations

from lyceum.llm.filter_audit import audit_orders, document_failures

LABELS = "doc_id long, quality int, toxic int, text string"


def _fails(text, earlier):
    words = text.encode().split()
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": text in earlier,
    }


def _by_hand(docs, labels):
    rows, want = [], {}
    for d in docs:
        earlier = {e.text or "" for e in docs if e.doc_id is not None and (d.doc_id is None or e.doc_id < d.doc_id)}
        found = [x for x in labels if x[0] == d.doc_id and d.doc_id is not None]
        rows.append((d.source or "", _fails(d.text or "", earlier), any(x[1] == 1 for x in found), any(x[2] == 1 for x in found)))
    for part in {r[0] for r in rows}:
        of_filter = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            kept = [r for r in rows if r[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                here = [r for r in kept if r[1][f]]
                kept = [r for r in kept if not r[1][f]]
                alone = sum(r[0] == part and r[1][f] and sum(r[1].values()) == 1 for r in rows)
                want[part, "".join(order), step] = [
                    len(kept), len(here), sum(r[1][f] for r in gone), alone, sum(r[2] for r in here), sum(r[3] for r in here), f,
                ]
                gone += here
                of_filter[f] += len(here)
        for key, row in want.items():
            if key[0] == part:
                row[6] = of_filter[row[6]]
    return want


def test_equals_filters_applied_in_turn(spark, odd_docs):
    long = " ".join(f"word{i}" for i in range(250))
    more = [(20, long, "a"), (21, long, "a"), (22, long + " #", "b"), (23, long, None), (24, "THE " * 300, "a"), (None, long, "b"), (25, "", "")]
    docs = odd_docs.select("doc_id", "text", "source", "size").union(spark.createDataFrame([(*r, 1) for r in more], "doc_id long, text string, source string, size int"))
    labels = [(20, 1, 0), (21, 1, 1), (5, 1, None), (5, None, 1), (24, 0, 1), (None, 1, 1), (99, 1, 1)]
    got = audit_orders(document_failures(docs, spark.createDataFrame([(*x, "clash") for x in labels], LABELS)), "ABCDE").collect()
    want = _by_hand(docs.collect(), labels)
    assert len(got) == len(want)
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_no_documents(spark, no_docs):
    assert audit_orders(document_failures(no_docs, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0
