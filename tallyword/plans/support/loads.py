"""Load CSV exports of calls and tickets. Other support jobs can use the `out_dir` as their `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from tallyword.sources.csv_files import POSITION_COLUMNS, SPLIT_BYTES, load_csv
from tallyword.sources.files import list_files, read_files, unpack_stage
from tallyword.sources.spec import TableSpec
from tallyword.sources.workspace import new_folder

CALLS, TICKETS = "calls/", "tickets/"

CALL_RECORDS = TableSpec(
    "call_transcripts",
    """date_created date, language string, country string, product string, category string, damage_type string,
    transcript string""",
    max_lengths={
        "language": 60,
        "country": 60,
        "product": 60,
        "category": 60,
        "damage_type": 90,
    },
)

TICKET_RECORDS = TableSpec(
    "support_tickets",
    """ticket_id string, customer_name string, customer_email string, service_type string, request string,
    contact_preference string""",
    max_lengths=dict.fromkeys(
        [
            "ticket_id",
            "customer_name",
            "customer_email",
            "service_type",
            "contact_preference",
        ],
        60,
    ),
)


def transcripts_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the calls table with valid records from the staged CSV files and quarantine invalid records."""
    files = read_files(spark, unpack_stage(spark, data_dir, CALLS), "*.csv")
    calls, _ = load_csv(
        files, CALL_RECORDS, out_dir or new_folder(spark, "calls"), id_column="call_id"
    )
    return calls.drop("call_id")


def load_call_archive(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Overwrite the calls table from a single CSV file of any size, read in parallel splits.

    Returns one row per loaded or quarantined record, with its record_number, start_line and accepted flag.
    Data fields are populated only for accepted records.
    """
    archive = list_files(spark, path).withColumn(
        "relative_path", substring_index("file_url", "/", -1)
    )
    output_path = out_dir or new_folder(spark, "calls")
    valid_records, invalid_records = load_csv(
        archive,
        CALL_RECORDS,
        output_path,
        "call_id",
        traced=True,
        split_bytes=split_bytes,
    )
    calls = valid_records.select(
        *POSITION_COLUMNS, lit(True).alias("accepted"), *CALL_RECORDS.schema.names
    )
    return calls.unionByName(
        invalid_records.select(*POSITION_COLUMNS, lit(False).alias("accepted")),
        allowMissingColumns=True,
    )


def tickets_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the tickets table with valid records from the staged CSV files and quarantine invalid records."""
    files = read_files(spark, unpack_stage(spark, data_dir, TICKETS), "*.csv")
    return load_csv(files, TICKET_RECORDS, out_dir or new_folder(spark, "tickets"))[0]
