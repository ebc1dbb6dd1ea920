"""Schemas and readers for the input tables, each a Parquet file or folder `<name>.parquet` in the data directory.

A stored table with the same name in that directory takes precedence, so one job's output can be another's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyword.sources import restaurant_schema
from tallyword.sources.table import Table

INPUT_COLUMNS = {
    "pos_orders": restaurant_schema.ORDERS.columns,
    "order_items": restaurant_schema.ORDER_ITEMS.columns,
    "employee_schedules": restaurant_schema.EMPLOYEE_SCHEDULES.columns,
    "inventory_transactions": restaurant_schema.INVENTORY_TRANSACTIONS.columns,
    "customer_reviews": restaurant_schema.CUSTOMER_REVIEWS.columns,
    "locations": restaurant_schema.LOCATIONS.columns,
    "menu_items": restaurant_schema.MENU_ITEMS.columns,
    "lookups": "code string, list_name string, name string, detail string, extra string",
    "call_transcripts": """call_id bigint, date_created date, language string, country string, product string,
        category string, damage_type string, transcript string""",
    "support_tickets": """ticket_id string, customer_name string, customer_email string, service_type string,
        request string, contact_preference string, teacher_label string""",
    "reply_examples": "example_id bigint, request string, contact_preference string, reply string",
    "staff_questions": "question_id bigint, question string",
    "stage_files": "relative_path string, last_modified timestamp_ntz, content binary",
    "listing_changes": """change_id bigint, listing_id bigint, changed_at timestamp_ntz, is_deleted boolean,
        room_type string, amenities array<string>, price decimal(10,2), cancellation_policy string, summary string,
        description string, space string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "events": "event_id bigint, event_type string, props string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read().to(StructType.fromDDL(INPUT_COLUMNS[name]))
    return spark.read.schema(INPUT_COLUMNS[name]).parquet(input_path(data_dir, name))


def read_lookup(
    spark: SparkSession, data_dir: str, list_name: str, **column_mapping: str
) -> DataFrame:
    """Read a manually maintained list from `lookups`, renaming its generic columns with `new_name="old_name"`."""
    lookup_df = read_input(spark, data_dir, "lookups").filter(
        col("list_name") == list_name
    )
    return lookup_df.select(
        *(
            col(old_name).alias(new_name)
            for new_name, old_name in column_mapping.items()
        )
    )
