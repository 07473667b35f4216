"""The CSV edge cases in this file are synthetic test data."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import day, collect_sorted_rows
from tillhouse.concurrency import run_concurrently
from tillhouse.schema import LANDED_LINES_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.landing_folder import read_landing_folder
from tillhouse.sources.parquet import write_table
from tillhouse.sources.scratch import create_scratch_folder

SALES_HEADER = "sale_id,sale_date,store_id,product_id,quantity"


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    lines_by_file = {
        "big file+1%.csv": [f"line {n}" * (n % 3) for n in range(3000)],
        "small.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert collect_sorted_rows(read_landing_folder(spark, str(tmp_path))) == [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_landed_lines(frame, **lines_by_file: list[str]):
    rows = [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, start=1)
    ]
    return frame(LANDED_LINES_SCHEMA, rows)


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.write_text_atomically(spark, path, "fïrst")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "second")
    assert files.read_text(spark, path) == "fïrst"


def test_write_table_overwrites_table_but_not_unrelated_files(frame, tmp_path):
    for value in (1, 2):
        assert collect_sorted_rows(
            write_table(frame("n int", [(value,)]), str(tmp_path))
        ) == [(value,)]
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not part of a table"):
            write_table(frame("n int", [(3,)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def mock_cluster_session(spark, conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    session = mock_cluster_session(spark, {"spark.checkpoint.dir": str(tmp_path)})
    first, second = (Path(create_scratch_folder(session, "work")) for _ in range(2))
    assert first != second and first.parent == second.parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session(spark, {}), "work")


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    spark.sparkContext.setLocalProperty("purpose", "nightly")
    jobs = [
        lambda: spark.range(3).agg(F.sum("id")).first()[0],
        lambda: spark.sparkContext.getLocalProperty("purpose"),
    ]
    assert run_concurrently(spark, jobs) == [3, "nightly"]
