"""Every pipeline stage on odd made-up documents: no stage fails, loses a column or drops what it should keep."""

import pytest

import corpus_pipeline
from rillet.sources.tables import table_path
from tests.llm.test_corpus_operators import DOCUMENTS, odd_documents, some_text

ITEM = "Yesterday the baker sold 12 loaves to a man and later 12 loaves more for 30 euros in total"


@pytest.fixture(scope="module")
def folder(spark, odd_documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    leaked = spark.createDataFrame([(80, some_text(80) + " " + ITEM, "en", "s1", 1, "x")], DOCUMENTS)
    odd_documents.unionByName(leaked).write.parquet(table_path(path, "documents"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(
        table_path(path, "benchmark"))
    spark.createDataFrame([(i, 1, None) for i in range(40)] + [(None, 0, 0)],
                          "doc_id bigint, quality int, toxic int").write.parquet(table_path(path, "labels"))
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(table_path(folder, "documents"))


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_takes_empty_tables(spark, folder, documents, name, stage):
    for docs in (documents, documents.limit(0)):
        out = stage(spark, docs, folder)
        assert set(documents.columns) <= set(out.columns)
        assert ids(out) <= ids(docs)


def test_filters_drop_only_what_they_name(spark, folder, documents):
    everything = ids(documents)
    assert ids(corpus_pipeline.good_quality(spark, documents, folder)) == everything     # all labels are good
    assert everything - ids(corpus_pipeline.without_near_copies(spark, documents, folder)) == {51, 52, 61, 70}
    assert everything - ids(corpus_pipeline.without_benchmark(spark, documents, folder)) == {80}


def test_all_stages_in_a_row(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    assert {r.shard for r in out} <= set(range(8))
    assert not {r.doc_id for r in out} & {51, 52, 61, 70, 80}
    assert len({(r.shard, r.slot) for r in out}) == len(out)
