"""Compare every exact-result query with its DuckDB SQL or Python reference implementation."""

from __future__ import annotations

import importlib
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import plain
from tests.comparing import assert_matches_sql, assert_rows
from wardflow.catalog import named_queries
from wardflow.jobs import cohorts, exports, flags, patients

QUERIES = named_queries()
AREAS = ("patients", "flags", "labs", "cohorts", "studies", "vitals", "trends")
SQL_MODULES = [
    *(f"wardflow.jobs.{area}_sql" for area in AREAS),
    "wardflow.streaming.streams_sql",
]
STATEMENTS = {
    name.lower(): statement
    for module in SQL_MODULES
    for name, statement in vars(importlib.import_module(module)).items()
    if name.isupper() and name.lower() in QUERIES
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(plain, name) for name in QUERIES if hasattr(plain, name)
}


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert_rows(result_df, REFERENCE_IMPLEMENTATIONS[name](data_dir))


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since each uses only one core."""
    with ThreadPoolExecutor(max_workers=5) as batch_pool, ThreadPoolExecutor(
        max_workers=1
    ) as streaming_pool:

        def submit_comparison(any_tables: str, name: str) -> Future:
            pool = streaming_pool if "stream" in name else batch_pool
            return pool.submit(
                compare, spark, request.getfixturevalue(any_tables), name
            )

        selected_tests = (
            test for test in request.session.items if "comparisons" in test.fixturenames
        )
        return {
            test.nodeid: submit_comparison(**test.callspec.params)
            for test in selected_tests
        }


@pytest.mark.parametrize("name", [*STATEMENTS, *REFERENCE_IMPLEMENTATIONS])
def test_query_matches_reference(comparisons, request, any_tables, name):
    comparisons[request.node.nodeid].result()


def test_normalize_documents_changes_only_extended_json_values(spark, any_tables):
    rows_by_line_id = {
        row.line_id: row
        for row in exports.normalize_documents(spark, any_tables).collect()
    }
    documents = plain.documents(any_tables)
    assert len(rows_by_line_id) == len(documents)
    for line_id, _id, document in documents:
        replacement_counts = Counter()
        assert plain.parse_json(
            rows_by_line_id[line_id].document
        ) == plain.normalize_extended_json(document, replacement_counts)
        assert rows_by_line_id[line_id][1:2] + rows_by_line_id[line_id][3:] == (
            _id,
            replacement_counts["ids"],
            replacement_counts["dates"],
        )


def test_multi_cohort_features_joins_each_cohort_to_bed_occupant_flags(
    spark, any_tables
):
    patient_id_by_bed = {
        row[:3]: row._id for row in patients.bed_occupants(spark, any_tables).collect()
    }
    flags_by_patient_id = {
        row._id: row[-7:] for row in flags.feature_table(spark, any_tables).collect()
    }
    expected = [
        (
            *record[:2],
            patient_id_by_bed[record[2:5]],
            record[5],
            *flags_by_patient_id[patient_id_by_bed[record[2:5]]],
        )
        for record in plain.read_cohort_files(any_tables)
        if record[2:5] in patient_id_by_bed
    ]
    assert_rows(cohorts.multi_cohort_features(spark, any_tables), expected)
