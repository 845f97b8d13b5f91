import pytest

import corpus_pipeline
from porchlight.llm.staging import stored
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="module")
def clean_texts(duck):
    query = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE toxic = 0 AND quality = 1 AND lang = ?"
    return [
        duck.execute(f"{query} ORDER BY length(text) DESC", [lang]).fetchall()[0][0]
        for lang in ("en", "de", "fr")
    ]


def test_each_stage_drops_expected_documents(spark, data_dir, clean_texts):
    english, german, french = clean_texts
    # The insults are synthetic test data.
    rows = [
        (101, english),
        (102, german),
        (103, french),
        (104, f"{english[:500]} you stupid idiot, you moron"),
    ]
    rows += [
        (105, "12 34 56"),
        (106, german.replace(" ", " \t")),
        (107, f"{french} fin"),
        (101, english),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows + EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    )
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes
            == with_clashing_columns(spark.createDataFrame([], DOCUMENT_SCHEMA)).dtypes
        )
        docs = stored(stage(spark, docs, data_dir))
        doc_level_df = docs.filter("piece = 0") if "piece" in docs.columns else docs
        remaining_ids_by_stage.append(
            sorted(row.doc_id for row in doc_level_df.filter("doc_id > 100").collect())
        )
    assert remaining_ids_by_stage == [
        [101, 101, 102, 103, 105, 106, 107],
        [101, 101, 102, 103, 106, 107],
        [101, 102, 103, 107],
        [101, 102, 103],
        [101, 102, 103],
    ]


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], f"{DOCUMENT_SCHEMA}, lang string").coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
