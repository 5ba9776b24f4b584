"""Builders for small synthetic test rows and DataFrames."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.schemas import EXPORT_LINE_SCHEMA, HISTORY_SCHEMA, PATIENT_SCHEMA


def at(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def entry(hours: float | None, hr=80.0, rr=18.0, verified=True) -> dict:
    timestamp = None if hours is None else at(hours)
    return {"timestamp": timestamp, "isVerified": verified, "daysHR": hr, "daysRR": rr}


def patient(_id: str, **fields) -> dict:
    bed = {"hospitalName": "North", "unitName": "ICU", "bedNo": "01"}
    return (
        {"_id": _id, "CPMRN": _id, "encounters": "1", "isCurrentlyAdmitted": True}
        | bed
        | fields
    )


def reading(
    stay: str | None, hours, hr=80.0, rr=18.0, chosen=False, discharged=False
) -> dict:
    timestamp = None if hours is None else at(hours)
    values = (
        stay,
        "1",
        "North",
        "ICU",
        "01",
        hr,
        rr,
        timestamp,
        None,
        chosen,
        discharged,
    )
    return dict(zip(HISTORY_SCHEMA.names, values))


def make_patients_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, PATIENT_SCHEMA, list(rows))


def make_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, HISTORY_SCHEMA, list(rows))


def make_export_lines_df(spark: SparkSession, *bodies: dict | str) -> DataFrame:
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    rows = [{"line_id": line_id, "body": text} for line_id, text in enumerate(texts, 1)]
    return make_df(spark, EXPORT_LINE_SCHEMA, rows)
