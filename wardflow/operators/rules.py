"""User-defined keyword and lab rules, stored in tables and applied to every patient.

Rules are configuration. They are compiled to column expressions, so a scan reads only the fields
that the rules reference and patient data is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.keywords import (
    NOTE_HEADINGS,
    ORDER_TEXT_TARGETS,
    KeywordRule,
    matching_rule_indexes,
)
from wardflow.functions.labs import LabRule, Limit
from wardflow.functions.values import collection_literal, let
from wardflow.functions.variants import document_as_variant
from wardflow.schemas import TEXT, TEXT_ARRAY, WHOLE_DOCUMENT_COLUMN
from wardflow.session import materialize

# Keyword rules share one matcher per target, while each lab rule needs its own expression.
KEYWORD_RULES_PER_SCAN = 10_000
LAB_RULES_PER_SCAN = 200


def get_allowed_rule_targets(schema: StructType) -> set[str]:
    """Return the valid targets for stored keyword rules: text columns, order texts and note values."""
    text_columns = {
        field.name for field in schema if field.dataType in (TEXT, TEXT_ARRAY)
    }
    return text_columns | ORDER_TEXT_TARGETS | set(NOTE_HEADINGS)


def apply_keyword_rules(
    patients: DataFrame, rules: DataFrame, rules_per_scan: int = KEYWORD_RULES_PER_SCAN
) -> DataFrame:
    """Compute ``matched`` for each patient and rule (``rule_name``, ``keywords``, ``targets``)."""
    parse_rule = partial(_parse_stored_rule, get_allowed_rule_targets(patients.schema))
    return _apply_keywords(patients, rules, parse_rule, rules_per_scan)


def find_keyword_rule_matches(
    patients: DataFrame,
    rules: DataFrame,
    *passthrough_cols: str,
    rules_per_scan: int = KEYWORD_RULES_PER_SCAN,
) -> DataFrame:
    """Return ``_id``, ``passthrough_cols`` and ``rule_name`` for each matching patient and rule.

    Prefer this to :func:`apply_keyword_rules` for large rule sets, since its cost scales with the
    number of matches rather than the cross product of patients and rules.
    """
    parse_rule = partial(_parse_stored_rule, get_allowed_rule_targets(patients.schema))

    def evaluate_page(page: list[Row]) -> DataFrame:
        matched_indexes = matching_rule_indexes(
            [parse_rule(row) for row in page], patients.schema
        )
        rule_names = F.transform(
            matched_indexes, lambda index: _rule_names_literal(page)[index]
        )
        return patients.select(
            "_id", *passthrough_cols, F.explode(rule_names).alias("rule_name")
        )

    return _scan_by_page(rules, rules_per_scan, evaluate_page)


def _parse_stored_rule(allowed: set[str], row: Row) -> KeywordRule:
    targets = [target for target in row.targets or () if target in allowed]
    return KeywordRule(row.keywords or (), targets)


def apply_rules_to_any_field(
    ingested_df: DataFrame,
    rules: DataFrame,
    rule_overrides: Mapping[str, KeywordRule] | None = None,
) -> DataFrame:
    """Compute ``matched`` for each ingested document and rule. Rules may target any retained field.

    ``rule_overrides`` are also applied, replacing any stored rules with the same names.
    """
    for name, rule in (rule_overrides or {}).items():
        override_df = rules.sparkSession.range(1).select(
            F.lit(name).alias("rule_name"),
            F.lit(list(rule.keywords)).cast("array<string>").alias("keywords"),
            F.lit(list(rule.targets)).cast("array<string>").alias("targets"),
        )
        rules = rules.filter(F.col("rule_name") != name).unionByName(
            override_df, allowMissingColumns=True
        )

    def parse_rule(row: Row) -> KeywordRule:
        targets = [target for target in row.targets or () if target != "*"]
        return KeywordRule(row.keywords or (), targets)

    document_variant = document_as_variant(ingested_df.schema).alias(
        WHOLE_DOCUMENT_COLUMN
    )
    documents = ingested_df.select("_id", "notes", document_variant)
    return _apply_keywords(documents, rules, parse_rule, KEYWORD_RULES_PER_SCAN)


def apply_lab_rules(
    patients: DataFrame, rules: DataFrame, rules_per_scan: int = LAB_RULES_PER_SCAN
) -> DataFrame:
    """Compute ``abnormal`` for each patient and rule (``rule_name``, ``label``, ``thresholds``)."""

    def parse_rule(row: Row) -> LabRule:
        limits = [
            Limit(item.analyte, item.low, item.high)
            for item in row.thresholds or ()
            if item
        ]
        return LabRule(row.label, limits)

    def evaluate_page(page: list[Row]) -> DataFrame:
        results = F.array(*(parse_rule(row).column(patients.schema) for row in page))
        results_by_rule = F.map_from_arrays(
            _rule_names_literal(page), results.cast("array<boolean>")
        )
        return patients.select(
            "_id", F.explode(results_by_rule).alias("rule_name", "abnormal")
        )

    return _scan_by_page(rules, rules_per_scan, evaluate_page)


def _apply_keywords(
    patients: DataFrame,
    rules: DataFrame,
    parse_rule: Callable[[Row], KeywordRule],
    page_size: int,
) -> DataFrame:
    def evaluate_page(page: list[Row]) -> DataFrame:
        all_indexes = collection_literal(list(range(len(page))), "array<int>")
        indexes_by_result = let(
            matching_rule_indexes([parse_rule(row) for row in page], patients.schema),
            lambda matches: F.create_map(
                F.lit(True), matches, F.lit(False), F.array_except(all_indexes, matches)
            ),
        )
        return (
            patients.select(
                "_id", F.explode(indexes_by_result).alias("matched", "numbers")
            )
            .select("_id", F.explode("numbers").alias("number"), "matched")
            .select(
                "_id",
                _rule_names_literal(page)[F.col("number")].alias("rule_name"),
                "matched",
            )
        )

    return _scan_by_page(rules, page_size, evaluate_page)


def _rule_names_literal(page: list[Row]) -> Column:
    return collection_literal([row.rule_name for row in page], "array<string>")


def _scan_by_page(
    rules: DataFrame, page_size: int, evaluate_page: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Union the results of one scan per page of rules, materializing full pages to bound plan size."""
    results = (
        (
            materialize(evaluate_page(page))
            if len(page) == page_size
            else evaluate_page(page)
        )
        for page in _paginate_rules(rules, page_size)
    )
    return reduce(DataFrame.unionByName, results)


def _paginate_rules(rules: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of up to ``page_size`` rules, ordered by ``rule_name``, which must be unique."""
    remaining_rules = rules
    while True:
        page = remaining_rules.orderBy("rule_name").take(page_size)
        yield page
        if len(page) < page_size:
            return
        remaining_rules = rules.filter(F.col("rule_name") > page[-1].rule_name)
