"""Test staff loads, metrics and natural-language queries. All employees and questions are synthetic test data."""

import re
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import lower

from tallyword.operators.questions import answer_questions
from tallyword.plans.staff.employees import (
    STAFF_METRICS,
    staff_load,
    staff_question_answers,
    staff_salary_metrics,
)
from tallyword.plans.statements import load_statement
from tallyword.sources.table import Table
from tests.helpers import make_df, collect_sorted, run_sql, stage, write_inputs


@pytest.fixture(scope="module")
def staff(spark):
    employees = [
        ("Payroll", "Northby", "Payroll Head", 90),
        ("Payroll", "Northby", "Clerk", 30),
        ("Payroll", "South Bay", "Clerk", None),
        ("Guest Care", "South Bay", "Clerk", 40),
        (None, "South Bay", None, 20),
    ]
    rows = [
        (*attributes, salary and Decimal(salary)) for *attributes, salary in employees
    ]
    return make_df(
        spark,
        "department string, location string, job_title string, salary decimal(10,2)",
        rows,
    )


def test_staff_load_assigns_increasing_ids_and_is_idempotent(
    spark, small_data, tmp_path
):
    loaded_rows = collect_sorted(staff_load(spark, small_data, str(tmp_path)))
    quarantined_count = Table(spark, f"{tmp_path}/staff_quarantine").read().count()
    assert [row[0] for row in loaded_rows] == list(range(1, len(loaded_rows) + 1))
    assert [row[1] for row in loaded_rows] == sorted(
        row[1] for row in loaded_rows
    ) and {row[1] for row in loaded_rows} == {1, 2}
    assert collect_sorted(staff_load(spark, small_data, str(tmp_path))) == loaded_rows
    assert (
        Table(spark, f"{tmp_path}/staff_quarantine").read().count()
        == quarantined_count
        > 0
    )


def test_incremental_load_appends_new_files_and_records(spark, tmp_path):
    def load_files(names_by_path):
        csv_files = {
            path: "header\n" + "".join(f"{name},,,,,,,\n" for name in names)
            for path, names in names_by_path.items()
        }
        loaded_df = staff_load(
            spark,
            write_inputs(tmp_path, stage_files=stage(csv_files)),
            f"{tmp_path}/out",
        )
        return dict(collect_sorted(loaded_df, "employee_id", "first_name"))

    first_load = load_files({"staff/a.csv": "AAB"})
    second_load = load_files({"staff/a.csv": "AABC", "staff/b.csv": "AD"})
    assert first_load.items() < second_load.items() and sorted(
        second_load.values()
    ) == list("AAABCD")
    assert list(second_load) == [1, 2, 3, 4, 5, 6]


def test_metrics_can_be_selected_and_filtered(staff):
    metrics_df = STAFF_METRICS.by_dimension(
        staff, ["department"], ["head_count", "max_salary"], "location = 'South Bay'"
    )
    assert collect_sorted(metrics_df.drop("dimension")) == [
        ("Guest Care", 1, 40),
        ("Payroll", 1, None),
        (None, 1, 20),
    ]
    with pytest.raises(ValueError, match=r"\['age', 'bonus'\]"):
        STAFF_METRICS.by_dimension(staff, ["age"], ["bonus"])


def test_answers_match_metrics_report(spark, tiny_data):
    answers_df = staff_question_answers(spark, tiny_data, ["Head count by office"])
    report_df = staff_salary_metrics(spark, tiny_data, ["location"], ["head_count"])
    expected_df = report_df.groupBy(lower("dimension_value")).sum("head_count")
    assert (
        collect_sorted(answers_df, "group_value", "answer")
        == collect_sorted(expected_df)
        != []
    )


def test_matches_very_long_dimension_value_in_question(spark):
    department = " ".join(f"word{i}" for i in range(3_000))
    staff_df = make_df(
        spark,
        "department string, location string, job_title string, salary decimal(10,2)",
        [(department,)],
    )
    questions_df = make_df(
        spark, "question string", [(f"How many work in {department}?",)]
    )
    assert collect_sorted(
        answer_questions(questions_df, staff_df, STAFF_METRICS), "conditions", "answer"
    ) == [(f"department = {department}", 1)]


def test_answers_supported_questions(spark, staff):
    expected = {
        "How many people are there?": [(None, 5)],
        "What is the AVERAGE salary in the payroll department?": [(None, 60)],
        "What's the highest salary of a Payroll Head?": [(None, 90)],
        "Head count of Guest Care at South Bay": [(None, 1)],
        "Total salary by location?": [("northby", 120), ("south bay", 60)],
        "How many work in each department in South Bay?": [
            ("guest care", 1),
            ("payroll", 1),
            (None, 1),
        ],
        "Which office has the lowest average salary?": [("south bay", 30)],
        "Which department has the lowest average salary?": [("guest care", 40)],
        "Which department has the highest salary?": [("payroll", 90)],
        "Which department has the lowest salary?": [("payroll", 30)],
        "Which team has the most people in South Bay?": [
            ("guest care", 1),
            ("payroll", 1),
        ],
        "How many people work in Payroll or Guest Care and work in Payroll?": [
            (None, 3)
        ],
        "How many people work in Guest Care and work in Payroll?": [(None, 0)],
        "Lowest salary of people who earn more than 90 by location": [(None, None)],
        "How many people work in Guest Care at Northby?": [(None, 0)],
        "How many people are not in Payroll?": [(None, 1)],
        "How many people earn more than 30?": [(None, 2)],
        "How many people earn at least 30 and less than 1,000.50?": [(None, 3)],
        "How many people work in Payroll and Guest Care?": [(None, 4)],
        "How many people are not in Payroll or Guest Care and work in South Bay?": [
            (None, 0)
        ],
        "Lowest salary of people who work as Clerk and earn more than 35 by location": [
            ("south bay", 40)
        ],
    }
    questions_df = make_df(
        spark, "question string", [(question,) for question in expected]
    )
    answers_df = answer_questions(questions_df, staff, STAFF_METRICS)
    actual = collect_sorted(
        answers_df, "question", "group_value", "answer", "status", "reason"
    )
    assert actual == [
        (question, group, answer, "answered" if answer else "nobody", None)
        for question in sorted(expected)
        for group, answer in expected[question]
    ]


def test_unsupported_questions_return_reason_and_null_answer(spark, staff):
    expected = {
        "How many people work in Atlantis?": "unknown words: atlantis",
        "What is the average age?": "unknown words: average age",
        "Who runs Payroll?": "unknown words: runs",
        "How many people earn lses than 30?": "unknown words: lses than",
        "How many people earn > 30?": "unknown words: >",
        "How many departments are there?": "no use for: departments",
        "How many people work in Payroll or Northby?": "no use for: or",
        "How many people work in Payroll or earn more than 30?": "no use for: or",
        "How many people do not earn more than 30?": "no use for: not",
        "Total salary by location by department": "it asks for several figures or breakdowns",
        "How many Payroll teams are there?": "no use for: teams",
        "Which department has the average salary?": "no use for: which",
        "Highest average salary by department": "no use for: highest",
        "Most people by department": "no use for: most people",
        "How many people work as Payroll?": "no use for: work as",
        "???": "it names no figure",
        None: "it names no figure",
    }
    questions_df = make_df(
        spark, "question string", [(question,) for question in [*expected, "???"]]
    )
    answers = answer_questions(questions_df, staff, STAFF_METRICS).collect()
    assert {row.question: row.reason for row in answers} == expected and len(
        answers
    ) == len(expected) + 1
    assert all(row.answer is None and row.status == "not_understood" for row in answers)


def test_question_table_answers_match_reference_sql(spark, small_data):
    records = run_sql(load_statement("staff_records"), small_data)
    column_by_value = {
        str(value).lower(): column
        for column in STAFF_METRICS.dimensions
        for value in records[column].drop_null()
    }
    value_pattern = "|".join(sorted(column_by_value, key=len, reverse=True))
    condition_pattern = rf"earn (more|less) than (\d+)|(work in|work as|are not in) ((?:(?: or | and )?(?:{value_pattern}))+)"
    aggregates = {
        "how many": "count(*)",
        "total": "sum",
        "average": "avg",
        "lowest": "min",
        "highest": "max",
    }

    def build_sql(question):
        conditions = ["true"]
        for direction, threshold, verb, values_text in re.findall(
            condition_pattern, question
        ):
            values = re.findall(value_pattern, values_text)
            in_predicate = (
                values
                and f"{'NOT' * ('not' in verb)} lower({column_by_value[values[0]]}) IN {values}"
            )
            conditions.append(
                in_predicate
                or f"salary {'>' if direction == 'more' else '<'} {threshold}"
            )
        aggregate = aggregates[re.search("|".join(aggregates), question)[0]]
        agg_expr = aggregate if "(" in aggregate else f"{aggregate}(salary)"
        group_expr = (
            question.partition(" by ")[2].strip("?").replace(" ", "_") or "NULL"
        )
        return f"SELECT lower({group_expr}), {agg_expr}::DOUBLE FROM records WHERE {' AND '.join(conditions)} GROUP BY 1"

    answers = defaultdict(dict)
    for row in (
        staff_question_answers(spark, small_data, explain=True)
        .filter("measure IS NOT NULL")
        .collect()
    ):
        answer_by_group = (
            {row.group_value: row.answer} if row.status == "answered" else {}
        )
        answers[" ".join(row.question.lower().split())] |= answer_by_group
    assert len(answers) > 350
    with duckdb.connect() as connection:
        connection.register("records", records)
        for question, answer_by_group in answers.items():
            assert answer_by_group == pytest.approx(
                dict(connection.sql(build_sql(question)).fetchall())
            ), question
