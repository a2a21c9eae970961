"""The daily staff job: stage an upload and upsert it into the employee table."""

import datetime
import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from stopclock.operators.staff import validate_upload, upsert_employees
from stopclock.scratch import staged
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.csv_files import read_csv
from stopclock.sources.tables import DayPartitionedTable, SnapshotTable

log = logging.getLogger(__name__)


class StaffRegister:
    """The employee table and its quarantine table, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.employees = SnapshotTable(spark, f"{root}/employees", schemas.EMPLOYEES)
        self.quarantine = DayPartitionedTable(
            spark,
            f"{root}/quarantine/employees",
            f"{schemas.EMPLOYEES}, upload_date date, violation string",
            key=[*self.employees.schema.names, "upload_date"],
            dated_by="upload_date",
        )

    def load(
        self,
        csv_path: str,
        upload_date: datetime.date,
        line_breaks_in_fields: bool = True,
    ) -> None:
        """Upsert one CSV upload by serial number. The upsert is atomic and idempotent.

        Rows with a missing serial number, and conflicting rows for the same number, are quarantined.
        A single large file can be split across tasks only if `line_breaks_in_fields` is False.
        """
        self.employees.create()
        upload_df = read_csv(
            self.spark, csv_path, schemas.EMPLOYEES, line_breaks_in_fields
        )
        with staged(validate_upload(upload_df)) as staged_df:
            rejected_df = staged_df.where("violation IS NOT NULL").withColumn(
                "upload_date", lit(upload_date)
            )
            merged_df = upsert_employees(
                self.employees.read(), staged_df.where("violation IS NULL")
            )
            nb_rejected, nb_employees = run_concurrently(
                self.spark,
                [
                    lambda: self.quarantine.append_absent(rejected_df),
                    lambda: self.employees.replace(merged_df),
                ],
            )
        log.info(
            "Upload of %s: %d rows quarantined, %d employees registered",
            upload_date,
            nb_rejected,
            nb_employees,
        )
