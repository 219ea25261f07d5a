import corpus_pipeline


def test_stages_keep_clean_documents_and_apply_decisions(spark, sf001, tokenizer_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = docs.count()
        assert 0.7 * before < after <= before, name
        before = after
    assert docs.where("text like '%[ip]%'").count() > 0
    tokens = corpus_pipeline.tokenise(spark, docs, sf001)
    assert tokens.count() == before
    assert tokens.where("n_tokens = 0").count() == docs.where("text is null or text = ''").count()


def test_missing_empty_and_repeated_rows(spark, tokenizer_dir, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, text, "en", "a"), (3, text, "en", "a"), (4, text, "en", "b"),
            (5, "some other text " * 9000, None, "b"), (6, text, "en", None), (6, "one more text", "en", None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for folder in ("full", "empty"):
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert sorted((r.doc_id, r.n_tokens > 0) for r in got) == [(1, False), (3, True), (5, True), (6, True)]
    assert next(r for r in got if r.doc_id == 6).n_tokens < 10
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
