"""The corpus pipeline stage by stage on odd rows, made up for the test."""

import corpus_pipeline
from shopflow.session import new_work_dir

TOXIC = "what a stupid worthless fool you are, stupid worthless fool"


def test_stages_keep_columns_and_take_effect(spark):
    root = new_work_dir(spark, "pipeline-tables")
    plain = [f"text {i} speaks of " + " ".join(f"topic{i}x{j}" for j in range(30)) for i in range(40)]
    leak = plain[5] + " and " + " ".join(f"q{j}" for j in range(20))
    texts = [*plain, plain[0], plain[1] + " end", leak, None, "", *[f"{TOXIC} {i}" for i in range(30)]]
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(texts)] + [(3, plain[3], "en", None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, text_key string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(TOXIC in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, leak.split(" and ")[1]), (2, "speaks of")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), root).count() == 0
        out = stage(spark, docs, root)
        if number < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == sorted([*range(45), 3])
    assert kept[1] == [*range(40), 41, 42, 43]
    assert kept[2] == [*range(40), 42, 43]
    assert kept[3] == kept[4] == [*range(40), 43]
