"""The corpus stages on documents with null and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_rows_with_null_and_repeated_ids(spark, scratch_dir):
    # Made-up texts: a benchmark passage in a row without an id, and one text delivered twice.
    passage = " ".join(f"term{k}" for k in range(12))
    text = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (None, "stays"), (1, text), (1, text), (2, "other")], "doc_id long, text string")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    docs = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    placed = corpus_pipeline.place_on_shards(spark, docs, scratch_dir)
    assert placed.columns == ["doc_id", "text", "shard"]
    assert sorted((r.text, r.doc_id) for r in placed.collect()) == [("other", 2), ("stays", None), (text, 1)]


def test_every_stage_keeps_columns_with_clashing_names(spark, scratch_dir):
    # Made-up documents: exact copies that only their own "row_key" tells apart, and a toxic one.
    rows = [(i, f"harmless text number {i} with some more words", "a", f"key {i}") for i in range(40)]
    rows += [(100 + i, f"vile insult {i} aimed at nobody", "a", "same") for i in range(40)]
    rows += [(200, rows[0][1], "a", "copy"), (201, None, None, None)]
    spark.createDataFrame([(i, int(100 <= i < 200)) for i, *_ in rows[:80]], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir)
    assert placed.columns == [*docs.columns, "shard"]
    got = placed.select("doc_id", "row_key").distinct().collect()
    assert 0 < len(got) <= 41 and all(r.doc_id < 100 and r.row_key == f"key {r.doc_id}" for r in got if r.doc_id not in (None, 201))
