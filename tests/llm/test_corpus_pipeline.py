from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_on_odd_rows(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == bool(docs.count())


def test_unlabelled_texts_with_letters_stay(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    want = [d for d in docs.collect() if any(c.isalpha() for c in d.text or "")]
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, want)) and len(want) == 10
