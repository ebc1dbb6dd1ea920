"""Fixtures shared by all tests."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache
from uuid import uuid4

import pytest

from tallyword.models.chat import ChatModel
from tallyword.session import start_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose JVM charset is ASCII, as it is in a container without a locale."""
    jvm_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **warehouse_conf, **jvm_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_data(request):
    """Parametrize a test over the standard dataset and a variant with more nulls and duplicates."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR has no odd folder")
    return data_dir


@pytest.fixture(scope="session")
def result_of(spark, request):
    """Provide a function that returns a job's result as an Arrow table.

    A small job leaves most cores idle, so all jobs of a parametrized test run concurrently.
    """

    @cache
    def run_jobs(test, data_dir):
        jobs = {
            item.callspec.params["job"]
            for item in request.session.items
            if item.function is test
        }
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), job)
                for job in jobs
            }

    return lambda test, job, data_dir: run_jobs(test, data_dir)[job].result()


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def recorder(tmp_path):
    """Return a chat model class that records each call to a file.

    The class is defined locally, so it is pickled by value when sent to the workers.
    """
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    class Recorder(ChatModel):
        def __init__(self, answer=str.upper, fails_on=None):
            self.answer, self.fails_on = answer, fails_on

        def reply(self, messages, options):
            (calls_dir / uuid4().hex).write_text(
                json.dumps({"messages": messages, **vars(options)})
            )
            if messages[-1]["content"] == self.fails_on:
                raise ConnectionError("no answer")
            return self.answer(messages[-1]["content"])

        @staticmethod
        def calls():
            return [json.loads(file.read_text()) for file in calls_dir.iterdir()]

        @classmethod
        def prompts(cls):
            return sorted(call["messages"][-1]["content"] for call in cls.calls())

    return Recorder
