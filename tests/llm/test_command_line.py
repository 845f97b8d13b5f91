from porchlight.llm.__main__ import main


def test_cli_writes_plan_output(spark, small_data_dir, tmp_path):
    main(
        [
            "--data",
            small_data_dir,
            "--output",
            f"{tmp_path}/prints",
            "document_fingerprints",
        ]
    )
    documents_df = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/prints").count() == documents_df.count()
