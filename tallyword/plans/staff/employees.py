"""Load staff records and compute head count and salary metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, struct, to_json, unhex

from tallyword.functions.columns import literal_dataframe
from tallyword.operators.metrics import Measure, Metrics
from tallyword.operators.numbering import append_with_ids
from tallyword.operators.partitioning import cached
from tallyword.operators.questions import INTERPRETATION_COLUMNS, answer_questions
from tallyword.sources.csv_files import accepted, parse_csv, rejected
from tallyword.sources.files import staged_files
from tallyword.sources.inputs import read_input
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder

STAFF = "staff/"

STAFF_RECORDS = TableSpec(
    "staff",
    """first_name string, last_name string, department string, job_title string, salary decimal(10,2),
    joining_date date, location string, email string""",
)

STAFF_METRICS = Metrics(
    dimensions={
        "department": ("department", "departments", "team", "teams"),
        "location": ("location", "locations", "office", "offices"),
        "job_title": ("job title", "job titles", "job", "jobs", "role", "roles"),
    },
    measures={
        "head_count": Measure(
            "count(*)",
            "sum(records)",
            ("how many", "head count", "headcount", "number of")
            + (
                "most people",
                "most employees",
                "most staff",
                "fewest people",
                "fewest employees",
                "fewest staff",
            ),
            of_nothing=0,
        ),
        "total_salary": Measure(
            "CAST(sum(salary) AS decimal(38,2))",
            "sum(total)",
            ("total salary", "total pay", "salary cost"),
        ),
        "avg_salary": Measure(
            "try_divide(double(sum(salary)), count(salary))",
            "try_divide(double(sum(total)), sum(amounts))",
            ("average salary", "mean salary", "average pay", "mean pay"),
        ),
        "min_salary": Measure(
            "min(salary)",
            "min(least)",
            ("lowest salary", "minimum salary", "lowest pay"),
        ),
        "max_salary": Measure(
            "max(salary)",
            "max(most)",
            ("highest salary", "maximum salary", "highest pay"),
        ),
    },
    amount="salary",
    amount_phrases=(
        "salary",
        "pay",
        "paid",
        "earn",
        "earns",
        "earning",
        "make",
        "makes",
    ),
    role="job_title",
)


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from all staff files."""
    return accepted(
        parse_csv(staged_files(spark, data_dir, STAFF, ".csv"), STAFF_RECORDS)
    ).drop("source_file")


def staff_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2024, 10, 1),
) -> DataFrame:
    """Append staff files to the employee table in two batches, older files first, assigning sequential IDs.

    Existing IDs never change, and invalid records are quarantined. Each row stores a hash of its source file name,
    position in the file and values. Previously loaded records are skipped by this hash, so the load is idempotent.
    """
    out_dir = out_dir or new_folder(spark, "staff")
    employees = Table(spark, f"{out_dir}/staff")
    quarantine = Table(spark, f"{out_dir}/staff_quarantine")

    def filter_new_records(df: DataFrame, table: Table) -> DataFrame:
        return (
            df.join(table.read(), "record_digest", "anti").select(df.columns)
            if table.exists()
            else df
        )

    files = staged_files(spark, data_dir, STAFF, ".csv")
    is_first_batch = col("last_modified") < lit(second_load_from).cast("timestamp_ntz")
    digest = unhex(md5(to_json(struct("*"))))
    for load_number, batch in enumerate(
        [files.filter(is_first_batch), files.filter(~is_first_batch)], start=1
    ):
        with cached(
            parse_csv(batch, STAFF_RECORDS)
            .drop("start_line")
            .withColumn("record_digest", digest)
        ) as records:
            quarantine.append(
                filter_new_records(rejected(records, "record_digest"), quarantine)
            )
            new_records = filter_new_records(
                accepted(records).drop("source_file"), employees
            )
            append_with_ids(
                employees,
                new_records.select(lit(load_number).alias("load_number"), "*"),
                "employee_id",
            )
    return employees.read().drop("record_digest")


def staff_salary_metrics(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = tuple(STAFF_METRICS.dimensions),
    measures: Sequence[str] = tuple(STAFF_METRICS.measures),
    where: str | None = None,
) -> DataFrame:
    """Compute head count and salary metrics for each selected dimension: department, location or job title.

    `where` is a SQL predicate applied to the input records.
    """
    return STAFF_METRICS.by_dimension(
        read_staff(spark, data_dir), dimensions, measures, where
    )


def staff_question_answers(
    spark: SparkSession,
    data_dir: str,
    questions: DataFrame | Sequence[str] | None = None,
    explain: bool = False,
) -> DataFrame:
    """Answer natural-language questions about head count and salaries, or report why one cannot be answered.

    `questions` is a short sequence of strings or a DataFrame with a `question` column, and defaults to the
    `staff_questions` input. A question may include or exclude departments, locations and job titles, filter by
    salary range, and request one breakdown or the top or bottom group. With `explain`, each answer includes the
    parsed interpretation of its question.
    """
    if questions is None:
        questions = read_input(spark, data_dir, "staff_questions")
    elif not isinstance(questions, DataFrame):
        questions = literal_dataframe(
            spark, [(question,) for question in questions], "question string"
        )
    answers = answer_questions(
        questions, materialize(read_staff(spark, data_dir), "staff"), STAFF_METRICS
    )
    question_text_columns = ["question"] if "question_id" in questions.columns else []
    return (
        answers
        if explain
        else answers.drop(*question_text_columns, *INTERPRETATION_COLUMNS)
    )
