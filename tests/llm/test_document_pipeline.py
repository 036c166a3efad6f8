import corpus_pipeline
import pytest
from made_up import odd_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, odd_rows()[6][1]), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_keep_columns_and_take_odd_and_no_documents(spark, tables, odd_documents, no_documents):
    for name, step in corpus_pipeline.STAGES:
        kept = step(spark, odd_documents, tables)
        assert [c for c in kept.columns if c != "shard"] == [c for c in odd_documents.columns if c != "shard"], name
        assert kept.count() > 0 and step(spark, no_documents, tables).count() == 0


def test_run_applies_every_decision(spark, tables, odd_documents):
    odd_documents.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tables}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    assert 6 not in ids  # contains a benchmark item
    assert not ids & {35, 36}  # copies of document 3
