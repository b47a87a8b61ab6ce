"""Tests for the corpus operator CLI."""

from tillbook.llm.__main__ import main
from tillbook.llm.queries import read_table
from tillbook.llm.token_files import read_token_files


def test_writes_token_files_alongside_result(spark, sample_dir, tmp_path):
    main(["stored_token_ids", sample_dir, str(tmp_path)], spark)
    doc_count = read_table(spark, sample_dir, "documents").count()
    assert spark.read.parquet(str(tmp_path / "result")).count() == doc_count
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == doc_count
