"""Tests comparing the splittable CSV scan with Python's CSV reader. All files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.comparing import assert_rows, settings
from tests.rows import at
from wardflow import read_csv, read_history
from wardflow.operators.sequences import MAX_ROWS_SETTING

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}


def generate_edge_case_csv(
    seed: int, header: list[str], num_records: int, line_end: str
) -> str:
    """Generate CSV with embedded commas, newlines, escaped and stray quotes, and multi-split fields."""
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(header)
    for i in range(num_records):
        tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "é", "plain", " "]
        fields = [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 4]))) for _ in header
        ]
        fields[-1] += "a,b\n" * 1500 * (i == 70)
        writer.writerow(
            rng.choice([fields, fields, fields, fields[:1], [*fields, "surplus"], []])
        )
        buffer.write(rng.choice(["", "", f'5" tube,"x"y"z,{i}{line_end}']))
    return buffer.getvalue()


@pytest.mark.parametrize("max_rows", [50, 100_000], ids=["sliced", "whole"])
def test_scan_matches_sequential_reader_across_split_boundaries(
    spark, tmp_path, max_rows
):
    csv_by_name = {
        "a.csv": "\ufeff\r\n" + generate_edge_case_csv(1, ["x", "y", "z"], 500, "\r\n"),
        "b.csv": generate_edge_case_csv(2, ["two\nlines", "x"], 200, "\n").removesuffix(
            "\n"
        ),
        "c.csv": "",
        "d.csv": "only header",
    }
    for name, text in csv_by_name.items():
        (tmp_path / name).write_bytes(text.encode())
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {MAX_ROWS_SETTING: str(max_rows), **SMALL_SPLITS, **no_coalesce_conf}
    ):
        result_df = read_csv(spark, str(tmp_path))
    assert result_df.columns == ["x", "y", "z", "two\nlines", "only header"]
    records = [
        record for text in csv_by_name.values() for record in plain.parse_csv(text)[1]
    ]
    assert_rows(
        result_df, [tuple(map(record.get, result_df.columns)) for record in records]
    )


def test_large_history_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    notes = ['"seen,\n""twice"""' if i % 100 == 0 else "" for i in range(1000)]
    lines = [
        f"{i},80,2024-01-01T01:00:00,TRUE,{note}\n" for i, note in enumerate(notes)
    ]
    header = "cpmrn,HR,vitalTimestamp,isDischarged,reviewNote\n"
    (tmp_path / "history.csv").write_text(header + "".join(lines))
    with settings(spark, SMALL_SPLITS):
        result_df = read_history(spark, f"{tmp_path}/history.csv", "csv")
    expected_notes = ['seen,\n"twice"' if note else None for note in notes]
    assert_rows(
        result_df,
        [(str(i), 80.0, at(1), True, note) for i, note in enumerate(expected_notes)],
    )
    assert (
        "SortMergeJoin" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    partition_counts_df = (
        result_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 100


def test_reads_gzip_with_empty_and_duplicate_column_names(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b",a,a,A,a.1\n0,1,2,3,4\n"))
    result_df = read_csv(spark, str(tmp_path))
    assert result_df.first().asDict() == {
        "_c0": "0",
        "a": "1",
        "a.1": "2",
        "A#2": "3",
        "a.1.1": "4",
    }


def test_empty_directory_or_unterminated_quote_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no table"):
        read_history(spark, str(tmp_path), "csv")
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "b.csv").write_text('x\n"1\n2"\n"cut off\n3\n')
    with pytest.raises(ValueError, match="line 4 of .*b.csv never ends"):
        read_csv(spark, str(tmp_path))
