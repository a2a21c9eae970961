"""Validate daily uploads and upsert them into the employee table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopclock.operators.keys import find_key_violations

_OVERWRITTEN = ("employee_markme", "description", "leave_days")


def validate_upload(upload: DataFrame) -> DataFrame:
    """Deduplicate an upload and set `violation` where the key is null or has conflicting rows."""
    deduplicated = upload.distinct()
    bad_keys = find_key_violations(deduplicated, ["serial_number"]).selectExpr(
        "serial_number AS bad_key", "violation"
    )
    return deduplicated.join(bad_keys, expr("serial_number <=> bad_key"), "left").drop(
        "bad_key"
    )


def upsert_employees(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert employees by serial number. Nulls overwrite stored values; `company_name` is only set on insert."""
    stored = employees.selectExpr("serial_number", "struct(*) AS stored")
    uploaded = updates.selectExpr("serial_number", "struct(*) AS uploaded")
    return stored.join(uploaded, "serial_number", "full").selectExpr(
        "serial_number",
        "if(stored IS NULL, uploaded.company_name, stored.company_name) AS company_name",
        *(
            f"if(uploaded IS NULL, stored.{name}, uploaded.{name}) AS {name}"
            for name in _OVERWRITTEN
        ),
    )
