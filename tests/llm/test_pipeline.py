import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, root).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if name != "packing":
            assert docs.columns == columns
            assert 0.8 * before < docs.count() <= before
    assert docs.filter("offset + length > 4096").count() == 0
