"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime
from hashlib import md5
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyword.plans.statements import load_statement
from tallyword.sources.inputs import INPUT_COLUMNS, input_path


def arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def apply(spark, column_fn, values, data_type="string"):
    """Apply a column function to `values` and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def stage(files):
    """Build `stage_files` rows from a mapping of path to text or bytes."""
    modified_at = datetime(2024, 5, 6, 7, 8, 9, 750_000)
    return [
        (path, modified_at, body.encode() if isinstance(body, str) else body)
        for path, body in files.items()
    ]


def write_inputs(folder, **tables):
    """Write input tables to `folder` and return its path for use as a data directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(INPUT_COLUMNS[name], rows), input_path(str(folder), name)
        )
    return str(folder)


def sort_rows(rows):
    """Return rows as sorted tuples. The sort key excludes floats and lists, since floats may have rounding errors."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (v is None, v) for v in row if not isinstance(v, (float, list))
        ],
    )


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, action):
    """Run `action` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def hash_embedding(text):
    """Return the L2-normalized hashing embedding of `text`, or None if it has no terms."""
    terms = regex.findall(r"[\p{L}\p{N}]+", text or "")
    counts = np.bincount(
        [int(md5(t.lower().encode()).hexdigest()[:8], 16) % 768 for t in terms],
        minlength=768,
    )
    return counts / np.linalg.norm(counts) if terms else None


def brute_force_top_k(query_vector, corpus, k):
    """Return the ids of the `k` unit vectors in `corpus` with the highest cosine similarity to `query_vector`."""
    if query_vector is None:
        return []
    scored = [
        (-round(float(query_vector @ vector), 6), key)
        for key, vector in corpus.items()
        if vector is not None
    ]
    return [key for _, key in sorted(scored)[:k]]


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on the columns of `expected`, ignoring row order."""
    assert [
        name for name in actual.column_names if name in expected.column_names
    ] == expected.column_names
    exact_columns = [
        f.name
        for f in expected.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name]
            ), f"{name}: {actual_row} != {expected_row}"


def assert_matches_statement(actual, name, data_dir):
    assert_same_rows(
        actual if isinstance(actual, pa.Table) else actual.toArrow(),
        run_sql(load_statement(name), data_dir),
    )


def assert_count_near(count, trials, probability):
    """Assert that a binomial count is within five standard deviations of its expected value."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def _values_match(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
