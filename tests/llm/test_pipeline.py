import os

import corpus_pipeline
from tests.llm.helpers import corpus, frame


def test_stages_hand_on_documents(spark, small, scratch):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small)
        out.write.parquet(os.path.join(scratch, name))
        out = spark.read.parquet(os.path.join(scratch, name))
        if stage is not corpus_pipeline.tokenise:
            assert out.columns == docs.columns
        docs = out
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.where("not decodes").count() == 0


def test_odd_rows_pass_every_stage(spark, small):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, language int, _id int"
    rows = [(d, t, None if d % 3 else "en", None, None, 1, 2) for d, t in corpus()]
    rows += [rows[0], (None, rows[1][1], "en", "s", 1, 1, 2), (None, None, None, None, None, None, None)]
    for docs in (frame(spark, rows, schema), frame(spark, [], schema)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small)
            assert docs.count() >= 0
