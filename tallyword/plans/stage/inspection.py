"""List staged files and validate them without loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by

from tallyword.operators.joins import union_all
from tallyword.plans.staff.employees import STAFF, STAFF_RECORDS
from tallyword.plans.support.loads import CALL_RECORDS, CALLS, TICKET_RECORDS, TICKETS
from tallyword.sources.csv_files import parse_csv
from tallyword.sources.files import list_files, staged_files, unpack_stage
from tallyword.sources.spec import TableSpec

CSV_FEEDS = {CALLS: CALL_RECORDS, TICKETS: TICKET_RECORDS, STAFF: STAFF_RECORDS}


def file_listing(
    spark: SparkSession, data_dir: str, name_filter: str | None = None
) -> DataFrame:
    """Unpack the staged files and list each file's path, size, modification time and URL."""
    return list_files(spark, unpack_stage(spark, data_dir), name_filter)


def csv_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all staged CSV files without loading them, counting accepted records and rejections by reason.

    Returns one row per table_name and outcome, with record and file counts and the location of the first record.
    """

    def validate_feed(folder: str, spec: TableSpec) -> DataFrame:
        records = parse_csv(staged_files(spark, data_dir, folder, ".csv"), spec)
        outcome = coalesce("reject_reason", lit("accepted")).alias("outcome")
        return records.select(
            lit(spec.name).alias("table_name"), outcome, "source_file", "record_number"
        )

    return (
        union_all(validate_feed(folder, spec) for folder, spec in CSV_FEEDS.items())
        .groupBy("table_name", "outcome", "source_file")
        .agg(count("*").alias("records"), F.min("record_number").alias("first_record"))
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("files"),
            F.min("source_file").alias("first_file"),
            min_by("first_record", "source_file").alias("first_record"),
        )
    )
