import corpus_pipeline
from roofatlas.llm import tables


def test_stages_hand_on_documents(spark, small_dir):
    docs = tables.read(spark, small_dir, "documents")
    before, names = docs.count(), [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == len(set(names)) == 5
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and dict(kept.dtypes) == dict(docs.dtypes)
    coded = corpus_pipeline.run(spark, small_dir)
    rows = coded.collect()
    assert 0 < len(rows) < before
    assert len({r.doc_id for r in rows}) == len(rows)
    assert all(r.tokens.ids and r.tokens.decoded for r in rows)
