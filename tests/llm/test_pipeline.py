import corpus_pipeline
from reelrank.llm.storage import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    prose = " ".join(f"word{i} and more" for i in range(60))
    # Made-up documents: copies, a repeated row, a leaked benchmark item, an address, and rows with nulls.
    rows = [(1, prose), (2, prose), (1, prose), (3, f"before {item} after"), (4, "Write to ann.lee@corp.example today"),
            (5, None), (6, "123 !!"), (None, "a text without an id")]
    docs = spark.createDataFrame([(i, t, "en", None, t and len(t)) for i, t in rows], SCHEMA)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted((r.doc_id or 0 for r in docs.collect())))
    assert left == [[0, 1, 1, 2, 3, 4], [0, 1, 3, 4], [0, 1, 4], [0, 1, 4]]
    assert "ann.lee" not in docs.where("doc_id = 4").first().text
    places = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert len(places) == 3 and {p.sequence_id for p in places} == {0}


def test_whole_pipeline(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
