"""Flag invoices that need manual review before payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    isnull,
    lit,
    lower,
    size,
    when,
)

from tallyword.operators.joins import join_salted
from tallyword.operators.ranking import first_per_group
from tallyword.plans.invoices.extraction import HEADER_FIELDS, invoices_structured_load


def invoice_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per invoice file and problem: missing fields, inconsistent values or a duplicate invoice number.

    Among files with the same vendor and invoice number, the first by name is treated as the original. The others
    reference it in `same_as`.
    """
    invoices = invoices_structured_load(spark, data_dir, out_dir).withColumn(
        "vendor", lower("vendor_name")
    )
    dedup_keys = ["vendor", "invoice_number"]
    originals = first_per_group(
        invoices.dropna(subset=dedup_keys), dedup_keys, ["file_name"]
    ).select(
        *dedup_keys,
        col("file_name").alias("first_file"),
        col("total_amount").alias("first_total"),
    )
    is_duplicate = col("first_file") != col("file_name")
    same_total = col("first_total").eqNullSafe(col("total_amount"))
    missing_fields = array_compact(
        array(*(when(isnull(name), f"no {name}") for name in HEADER_FIELDS))
    )
    problems = concat(
        when(size(missing_fields) == len(HEADER_FIELDS), lit(["unreadable"])).otherwise(
            missing_fields
        ),
        array(
            when(col("due_date") < col("invoice_date"), "due before its date"),
            when(F.abs("line_sum") > F.abs("total_amount"), "lines exceed the total"),
            when(
                is_duplicate,
                when(same_total, "billed twice").otherwise("number reused"),
            ),
        ),
    )
    return join_salted(invoices, originals, dedup_keys, "left").select(
        "file_name",
        explode(array_compact(problems)).alias("problem"),
        when(is_duplicate, col("first_file")).alias("same_as"),
    )
