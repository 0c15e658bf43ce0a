from pyspark.sql import functions as F

import corpus_pipeline


def prose(k, n=70):
    word = lambda i: chr(97 + k) + chr(97 + i // 26) + chr(97 + i % 26)
    return "\n".join(" ".join(map(word, range(at, at + 10))) + "." for at in range(0, n, 10))


def test_stages_keep_one_of_each_group_and_all_clean_documents(spark):
    # Invented documents for the test.
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: None, 5: "x%%% " * 90, 6: prose(3), 7: prose(3) + "\none more line of this text."}
    docs = spark.createDataFrame([(i, t, "en", 0, i) for i, t in texts.items()], "doc_id long, text string, lang string, n_chars long, row int")
    clean = corpus_pipeline.quality_rules(spark, docs, "")
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 2, 3, 6, 7}
    lines = corpus_pipeline.line_dedup(spark, clean, "")
    assert {r.doc_id: r.text for r in lines.collect()} == {1: texts[1], 2: texts[2], 6: texts[6], 7: "one more line of this text."}
    single = corpus_pipeline.near_dedup(spark, clean, "")
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} >= {1, 2, 6} and 3 not in {r.doc_id for r in single.collect()}
    assert {r.doc_id for r in corpus_pipeline.pack(spark, single, "").collect()} == {r.doc_id for r in single.collect()}


def test_near_copies_with_odd_ids_and_columns(spark):
    # Invented documents for the test.
    rows = [(5, prose(1), "a"), (5, prose(2), "b"), (5, prose(2), "b"), (6, prose(1), "c"), (None, prose(2), "d"), (None, prose(3), "e"), (7, None, "f"), (8, " ", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").withColumn("_id", F.lit(1))
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.name for r in kept.collect()) == ["a", "b", "e", "f"]


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
