import corpus_pipeline


def test_steps_keep_what_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.written(stage(spark, docs, folder), "step")
        assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
        docs = result
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] >= sizes[4] > 0.6 * sizes[0]
    assert docs.groupBy("doc_id").count().filter("count > 2").count() == 0
