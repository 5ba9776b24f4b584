"""Rules evaluated against the lab reports in a patient's ``documents`` array."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.values import any_of, decimal_number, iso_time, let

# Sentinel timestamp for reports with a null or empty reportedAt.
_DEFAULT_REPORT_TIME = "1900-01-01T00:00:00Z"


def report_times(reports: Column) -> Column:
    """Return the timestamp used to rank each report, with null for unparseable values."""
    default_time = F.lit(_DEFAULT_REPORT_TIME).cast("timestamp_ltz")
    return F.transform(
        reports["reportedAt"],
        lambda text: F.when(text.isNull() | (text == ""), default_time).otherwise(
            iso_time(text)
        ),
    )


def latest_index(times: Column) -> Column:
    """Return the zero-based index of the latest timestamp from :func:`report_times`.

    Ties resolve to the lowest index. If any timestamp is unparseable, the order is undefined and
    the first report is used.
    """
    index = F.array_position(times, F.array_max(times)).cast("int") - 1
    return F.when(F.exists(times, lambda time: time.isNull()), 0).otherwise(index)


def parse_analyte_value(report: Column, analyte: str) -> Column:
    """Parse an analyte's value as a decimal number, or return null. Units are ignored."""
    return let(report["attributes"][analyte]["value"], decimal_number)


class Limit(NamedTuple):
    """The reference range for an analyte. Bounds set to None are not checked."""

    analyte: str | None
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class ReportRule(ABC):
    """A test of the latest report with a label. Older reports never fill in for it."""

    label: str | None
    ignore_case: bool = field(default=False, kw_only=True)

    @abstractmethod
    def holds(self, report: Column) -> Column:
        """Evaluate the rule on one report as a non-null boolean; false if the report is null."""

    def applies_to(self, report: Column) -> Column:
        """Check whether a report matches the rule's label."""
        if self.label is None:
            return F.lit(False)
        if self.ignore_case:
            return F.lower(report["label"]) == self.label.lower()
        return report["label"] == self.label

    def latest_report(self) -> Column:
        """Return the patient's latest report with the rule's label, or null if there is none."""

        def select_latest(reports: Column) -> Column:
            index = let(report_times(reports), latest_index)
            return F.get(reports, F.when(F.size(reports) > 1, index).otherwise(0))

        return let(F.filter("documents", self.applies_to), select_latest)

    def column(self, schema: StructType) -> Column:
        """Return the rule as a non-null boolean column for the given schema."""
        if "documents" not in schema.names:
            return F.lit(False)
        return let(self.latest_report(), self.holds)


@dataclass(frozen=True)
class LabRule(ReportRule):
    """True if any value in the latest report is strictly outside its reference range."""

    limits: Sequence[Limit]

    def holds(self, report: Column) -> Column:
        out_of_range_checks = (
            compare(parse_analyte_value(report, limit.analyte), float(bound))
            for limit in self.limits
            for compare, bound in ((operator.lt, limit.low), (operator.gt, limit.high))
            if limit.analyte is not None and bound is not None
        )
        return F.coalesce(any_of(out_of_range_checks), F.lit(False))


@dataclass(frozen=True)
class PresenceRule(ReportRule):
    """True if the latest report has an entry for the analyte, even if its value is "negative"."""

    analyte: str

    def holds(self, report: Column) -> Column:
        return report["attributes"][self.analyte].isNotNull()
