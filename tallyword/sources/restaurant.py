"""Read the restaurant tables from either the input files or the raw tables populated by the load jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyword.sources.inputs import read_input, read_lookup
from tallyword.sources.table import Table

# Raw tables delivered as code lists in `lookups`: table name -> (list name, column mapping).
_CODE_LISTS = {
    "categories": ("category", {"category_id": "code", "category_name": "name"}),
    "payment_types": (
        "payment_type",
        {"payment_type_id": "code", "payment_type_name": "name"},
    ),
    "inventory_items": (
        "inventory_item",
        {
            "inventory_item_id": "code",
            "item_name": "name",
            "category": "detail",
            "unit_of_measure": "extra",
        },
    ),
}


def get_input_name(table: str) -> str:
    """Return the name of the input that a raw table is loaded from."""
    return "pos_orders" if table == "orders" else table


def read_restaurant(
    spark: SparkSession, folder: str, table: str, since: date | None = None
) -> DataFrame:
    """Read a restaurant table by its raw table name. `folder` holds either the stored raw tables or the input tables.

    Pass `since` if undated and earlier rows are not needed. It prunes a stored table's undated partition and earlier
    monthly partitions, but does not filter individual rows.
    """
    raw_table = Table(spark, f"{folder}/{table}")
    if raw_table.exists():
        return raw_table.read(
            parts=lambda month: since is None
            or int(month) >= 100 * since.year + since.month
        )
    if table in _CODE_LISTS:
        list_name, column_mapping = _CODE_LISTS[table]
        return read_lookup(spark, folder, list_name, **column_mapping)
    return read_input(spark, folder, get_input_name(table))
