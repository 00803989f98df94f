import corpus_pipeline
from tests.llm.rows import documents, prose


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up rows: the insult stands for abusive text.
    item = prose(30, 999)
    texts = [prose(60, i) + (" blorgface" if i % 5 == 0 else "") for i in range(200)]
    texts += [texts[1], texts[2] + " end", prose(50, 700) + " " + item, None, ""]
    data = str(tmp_path)
    documents(spark, texts, source=lambda i: f"s{i % 4}").write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{data}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data)
        docs.write.parquet(f"{data}/{name}")
        docs = spark.read.parquet(f"{data}/{name}")
        assert name == "write_tokens" or docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    toxic = {i for i in range(200) if i % 5 == 0}
    assert left[0] == set(range(205)) - toxic
    assert left[0] - left[1] == {200, 201} and left[1] - left[2] == {202}
    assert left[3] <= left[2] and left[4] == left[3]


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    data, names = str(tmp_path), ["size", "target", "source_size", "copies", "leaks", "toxicity_score", "step", "row"]
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")
    spark.createDataFrame([(0, prose(30, 999))], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    docs = documents(spark, [prose(60, i) for i in range(30)])
    for k, name in enumerate(names):
        docs = docs.withColumn(name, docs.doc_id * 10 + k)
    rows = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data)
        assert out.columns == docs.columns and {tuple(r) for r in out.collect()} <= rows, name
