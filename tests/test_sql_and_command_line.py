"""Test the SQL functions and the command-line interface. All prompts are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyword.cli import main
from tallyword.models.classification import by_label_words, classify
from tallyword.models.sentiment import lexicon_sentiment
from tallyword.sql import register_sql_objects
from tests.helpers import assert_matches_statement, collect_sorted


@pytest.fixture(scope="module")
def sql(spark, tiny_data):
    register_sql_objects(spark, tiny_data)
    return spark.sql


def test_sql_text_functions_match_dataframe_api(spark, sql, tiny_data):
    sql_df = sql(
        """SELECT call_id, sentiment(transcript), classify_text(transcript, array('Torn seam', 'zipper'))
        FROM call_transcripts"""
    )
    text = col("transcript")
    label = classify(text, ["Torn seam", "zipper"], by_label_words)["label"]
    assert collect_sorted(sql_df) == collect_sorted(
        spark.table("call_transcripts").select(
            "call_id", lexicon_sentiment(text), label
        )
    )

    round_trip_df = sql(
        """SELECT call_id, translate_text(transcript, '', 'en') AS en_transcript,
            translate_text(en_transcript, 'en', 'de') AS de_transcript
        FROM call_transcripts WHERE language = 'German'"""
    )
    assert_matches_statement(round_trip_df, "translate_to_german", tiny_data)


def test_model_functions_accept_prompts_chat_messages_and_options(sql):
    row = sql(
        """SELECT complete('echo', 'hello'),
            complete('brief', array(named_struct('role', 'user', 'content', 'one two')), '{"max_tokens": 1}'),
            complete('echo', 'spy', '{"guardrails": true}'), complete('echo', NULL), try_complete('nope', 'hello'),
            summarize('One. Two.'), count_tokens('byte_bpe_50k', 'hello world')"""
    ).first()
    assert row == ("hello", "one", "Reply withheld.", None, None, "One. Two.", 2)
    with pytest.raises(Exception, match="unknown model"):
        sql("SELECT complete('nope', 'hello')").collect()


def test_date_and_time_functions(sql):
    query = (
        "SELECT day_of_week(:day), timestamp_from_parts(:day, time_from_parts(1, 2, 3))"
    )
    assert sql(query, args={"day": date(2024, 11, 3)}).first() == (
        0,
        datetime(2024, 11, 3, 1, 2, 3),
    )


def test_similarity_search_ranks_exact_text_match_first(spark, sql):
    document = spark.table("documents").orderBy(desc("n_chars")).first()
    top_hit = sql(
        """SELECT text, cosine_similarity(embed_text(text), (SELECT embed_text(:question))) AS score
        FROM documents ORDER BY score DESC LIMIT 1""",
        args={"question": document.text},
    ).first()
    assert top_hit == (document.text, pytest.approx(1))


def test_cli_lists_jobs_with_descriptions(capsys):
    main(["list"])
    assert (
        "executive_dashboard            The month-to-date scorecard"
        in capsys.readouterr().out
    )


def test_cli_passes_arguments_to_job(spark, tiny_data, tmp_path):
    main(
        [
            "run",
            "location_day_coverage",
            tiny_data,
            "as_of=2024-06-30",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        str(
            spark.read.parquet(str(tmp_path / "result"))
            .agg(F.max("calendar_date"))
            .first()[0]
        )
        == "2024-06-30"
    )


def test_cli_ingests_stream_and_runs_parameterized_query(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.txt").write_text("Vendor: O'Leek\nTotal: 12.34")
    main(
        [
            "follow",
            "invoice_ingest",
            f"inbox={tmp_path}/inbox",
            f"out_dir={tmp_path}/out",
        ]
    )
    main(
        [
            "sql",
            f"{tmp_path}/out",
            "SELECT total_amount FROM invoices WHERE vendor_name = :vendor",
            "vendor=O'Leek",
        ]
    )
    assert "12.34" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["follow", "invoice_ingest", "every=60"])
    assert "needs inbox, out_dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    "setting, complaint",
    [("day=1", "it takes as_of"), ("as_of=June", "cannot read 'June'")],
)
def test_cli_reports_invalid_arguments(tiny_data, capsys, setting, complaint):
    with pytest.raises(SystemExit):
        main(["run", "top_items", tiny_data, setting])
    assert complaint in capsys.readouterr().err
