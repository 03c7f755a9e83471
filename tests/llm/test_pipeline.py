import os

import corpus_pipeline


def test_stages_keep_columns_and_odd_rows_pass(spark, odd, tokenizers):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.count() > docs.count() * 0.8
    encoded = corpus_pipeline.run(spark, odd)
    assert encoded.where("n_tokens < 2").count() == 0 and encoded.count() > 0
