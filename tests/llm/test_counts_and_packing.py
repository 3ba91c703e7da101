import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lyceum.llm.packing import pack_documents, piece_digests
from lyceum.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def ids_of():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk_chars", [1 << 20, 7])
def test_counts_equal_the_library(odd_docs, ids_of, chunk_chars):
    special = odd_docs.sparkSession.createDataFrame([(90, "a  <|endoftext|> b don't 'll ''s  x"), (91, "aaaa" * 50)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(special)
    want = sorted((d.doc_id or -1, len((d.text or "").encode()), len(ids_of(d.text))) for d in docs.collect())
    got = count_tokens(docs, chunk_chars=chunk_chars).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_pieces_rebuild_every_document(odd_docs, ids_of):
    texts = {d.doc_id: d.text for d in odd_docs.collect()}
    pieces = pack_documents(odd_docs, length=64).collect()
    line = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))])
    assert len(line) == sum(len(ids_of(d.text)) + 1 for d in odd_docs.collect())
    for p in pieces:
        ids = [*ids_of(texts[p.doc_id]), 0]
        assert p.doc_tokens == len(ids) and np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length]
        at = p.sequence_id * 64 + p.offset
        assert line[at : at + p.length].tolist() == ids[p.start : p.start + p.length] and p.offset + p.length <= 64
    assert {zlib.crc32(p.ids) for p in pieces} == {r.ids_crc32 for r in piece_digests(pack_documents(odd_docs, length=64)).collect()}


def test_empty_tables(no_docs):
    assert count_tokens(no_docs).count() == pack_documents(no_docs).count() == 0


def test_very_long_white_space(spark, ids_of):
    text = "a" + " " * 2_000_000 + "b\n"
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*ids_of(text), 0]
