"""The stages one after the other, on odd rows and on none."""

import pytest
from corpus_pipeline import STAGES
from loanlens.session import materialize


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 0), (8, 0)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_clean_documents(spark, odd_docs, folder, rows):
    docs = odd_docs if rows is None else odd_docs.limit(0)
    counts = []
    for name, stage in STAGES:
        left = materialize(stage(spark, docs, folder), "test-stage")
        assert name == "packing" or left.columns == odd_docs.columns
        counts.append(left.select("doc_id").count())
        docs = left
    assert counts[0] == odd_docs.count() if rows is None else not any(counts)
