"""Test the size, freshness and lookup cost of the closed-partition index. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.faults import count_scanned_rows
from tests.rows import make_history_df, reading
from wardflow import HistoryStore, import_flags, update_history
from wardflow.operators.history import conform_to_history
from wardflow.sources import segments, stay_index
from wardflow.sources.segments import filter_by_key_ranges, select_segments_to_merge


def test_segment_count_and_write_amplification_grow_logarithmically():
    sizes, peak_segments, rewritten_size = {}, {}, 0
    for write_number in range(1, 5001):
        merged_size = sum(map(sizes.pop, select_segments_to_merge(sizes, 1)))
        sizes[str(write_number)], rewritten_size = (
            merged_size + 1,
            rewritten_size + merged_size,
        )
        peak_segments[write_number] = max(
            peak_segments.get(write_number - 1, 0), len(sizes)
        )
    assert sum(sizes.values()) == 5000 and rewritten_size < 25 * 5000
    assert peak_segments[50] <= 3 and peak_segments[5000] <= 6


def test_update_finds_discharged_stays_in_compacted_segments(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    for i in range(8):
        store.append(
            make_history_df(spark, reading(f"S{i}", 1, chosen=i < 4, discharged=True))
        )
    assert len(store.table.folders) == 8 and len(store.index.segments) <= 2
    incoming_rows = [reading(stay, hours) for stay in ("S0", "S7") for hours in (1, 2)]
    assert update_history(make_history_df(spark, *incoming_rows), store).rows_added == 2
    assert_rows(store.read_open(), [reading("S0", 2, chosen=True), reading("S7", 2)])


def test_stale_index_entries_are_ignored_after_folder_rewrite(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    other_rows = [reading(f"other {n}", 4000, discharged=True) for n in range(20)]
    store.replace(
        make_history_df(
            spark, reading("B", 1, chosen=True, discharged=True), *other_rows
        )
    )
    import_flags(make_history_df(spark, reading("B", 1, chosen=False)), store)
    assert len(store.index.segments) == 2
    update_history(make_history_df(spark, reading("B", 2000)), store)
    assert_rows(store.read_open(), [reading("B", 2000, chosen=False)])


def test_read_stays_prunes_unrelated_month_partitions(spark, tmp_path):
    first_stay = [reading("A", hours, discharged=True) for hours in (1, 1, 1000)]
    second_stay = [reading("A", 3000, discharged=True) | {"encounter": "2"}]
    open_stay = [reading("A", 9000) | {"encounter": "3"}]
    other_rows = [
        reading("B", hours, discharged=True) for hours in range(1, 9000, 1000)
    ]
    store = HistoryStore(spark, str(tmp_path))
    store.replace(
        make_history_df(
            spark, *first_stay, *second_stay, *open_stay, *other_rows, reading(None, 1)
        )
    )
    lookup_df = make_history_df(
        spark, *first_stay, reading(None, 1), reading("unknown", 1)
    )
    for keys_df, expected_rows, expected_folder_count in (
        (lookup_df, first_stay, 3),
        (lookup_df.select("cpmrn"), [*first_stay, *second_stay, *open_stay], 4),
    ):
        result_df = store.read_stays(keys_df)
        assert_rows(result_df, expected_rows)
        assert (
            len({Path(path).parent for path in result_df.inputFiles()})
            == expected_folder_count
        )


def test_lookup_skips_most_rows_of_large_index(spark, tmp_path, monkeypatch):
    stays_df = spark.range(300_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("cpmrn"),
        F.lit("1").alias("encounter"),
        F.lit(True).alias("isDischarged"),
    )
    store = HistoryStore(spark, str(tmp_path))
    store.replace(conform_to_history(stays_df))
    lookup_df = make_history_df(spark, reading(stays_df.first().cpmrn, 1))
    monkeypatch.setattr(stay_index, "materialize", lambda df: df)
    entries_df = store.index.entries_of(lookup_df, store.table.folders)
    assert count_scanned_rows(entries_df) < 100_000 and entries_df.count() == 1


def test_key_range_filter_has_no_false_negatives_for_any_key_count(spark, monkeypatch):
    monkeypatch.setattr(segments, "LISTED_KEYS", 20)
    monkeypatch.setattr(segments, "KEY_RANGES", 4)
    df = spark.range(300).selectExpr(
        "nullif(chr(id + 30) || 'é😀' || id, 'Aé😀35') AS key"
    )
    for predicate in (
        "key IS NULL",
        "key LIKE '%77'",
        "hash(key) % 20 = 0",
        "hash(key) > 0",
        "false",
    ):
        keys_df = df.filter(predicate)
        assert keys_df.subtract(filter_by_key_ranges(df, keys_df, "key")).isEmpty()
