"""Tests for the CSV and Parquet file sinks."""

import itertools
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tests.builders import frame, settings
from tests.compare import assert_same_rows
from tillbook.plans import stored_tables
from tillbook.sinks import files


def parts(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def test_csv_has_no_header_and_uses_minimal_quoting(spark, tmp_path):
    df = frame(
        spark, "id int, name string", list(enumerate(["a", "a,b", 'a"b', "", None], 1))
    )
    files.write_text_csv(df, str(tmp_path / "out"), order_by=["id"])
    (part,) = parts(tmp_path / "out")
    assert part.read_text() == '1,a\n2,"a,b"\n3,"a""b"\n4,""\n5,\n'


def test_csv_round_trip_preserves_values(spark, tmp_path):
    chars = 'a",\\ \n\r\t\0#'
    texts = [
        "".join(word)
        for size in range(4)
        for word in itertools.product(chars, repeat=size)
    ]
    texts += [None, "null", "\u00e9", "e\u0301", "\ufeffa", "\u2028", "long, " * 50_000]
    numbers = [None, math.nan, -math.inf, 0.1, 1e-40, 3e38, -0.0]
    rows = [(1, text, number) for text in texts for number in numbers]
    df = frame(spark, "id int, text string, number float", rows)
    files.write_text_csv(df, str(tmp_path / "out"))
    assert_same_rows(files.read_text_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_csv_write_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("earlier")
    with pytest.raises(FileExistsError):
        files.write_text_csv(spark.range(3), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]


@pytest.mark.parametrize("codec", files.PARQUET_CODECS)
def test_parquet_write_overwrites_with_single_file_in_given_codec(
    spark, tmp_path, codec
):
    files.write_parquet(spark.range(100), str(tmp_path), num_files=4)
    written_df = files.write_parquet(spark.range(3), str(tmp_path), codec=codec)
    (part,) = parts(tmp_path)
    assert pq.read_metadata(part).row_group(0).column(0).compression == codec.upper()
    assert_same_rows(written_df, [(0,), (1,), (2,)])


def test_sort_order_is_preserved_across_part_files(spark, tmp_path):
    files.write_parquet(
        spark.range(300), str(tmp_path), num_files=3, order_by=[desc("id")]
    )
    ids_per_file = [pq.read_table(part)["id"].to_pylist() for part in parts(tmp_path)]
    assert len(ids_per_file) == 3
    assert sum(ids_per_file, []) == list(reversed(range(300)))


def test_num_files_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError, match="num_files"):
        files.write_parquet(spark.range(3), str(tmp_path), num_files=0)


@pytest.mark.parametrize(("asked", "written"), [((), 1), ((2,), 2), ((None,), 3)])
def test_caller_controls_output_file_count(spark, messy, tmp_path, asked, written):
    messy.products.repartition(3).write.parquet(str(tmp_path / "products.parquet"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
        exported_df = stored_tables.write_text_csv(
            spark, str(tmp_path), str(tmp_path), *asked
        )
    assert len(parts(tmp_path / "text")) == written
    assert_same_rows(exported_df, messy.products)
