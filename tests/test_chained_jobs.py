"""Tests for jobs that read the output of upstream jobs, using synthetic calls, tickets and books."""

import pytest

from tallyword.models.chat import ChatModel
from tallyword.models.pages import python_extractor
from tallyword.models.prompted import PromptedModel
from tallyword.models.stand_ins import EchoModel
from tallyword.operators.completion import Completer
from tallyword.plans.corpus import books, texts
from tallyword.plans.support import completions, loads, tickets, translation
from tests.helpers import hash_embedding, collect_sorted, stage, write_inputs

FILES = {
    "calls/a.csv": 'header\n,German,,,,,"Agent: Hallo\nCustomer: Geld back tomorrow"\n,English,,,,,All done\n',
    "tickets/a.csv": "header\n7,,,,I lost my phone. ,Email\n",
    "books/scan.tif": b"\xff",
}
LOOKUPS = [
    ("1", "glossary", "geld", "money", "de"),
    ("2", "question", "Who makes honey?"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "documents": [(1, "tea tea time", "en", "web")],
        "benchmark": [(5, "tea")],
    }
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        stage_files=stage(FILES),
        lookups=LOOKUPS,
        **tables
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)


def test_loaded_calls_are_enriched_in_place_and_read_downstream(
    spark, data_dir, out_dir
):
    loads.transcripts_csv_load(spark, data_dir, out_dir)
    enriched_df = translation.enrich_transcripts(spark, data_dir, out_dir)
    flagged_df = enriched_df.join(completions.flag_followups(spark, out_dir), "call_id")
    assert collect_sorted(flagged_df, "en_transcript", "followup_needed") == [
        ("Agent: Hallo\nCustomer: money back tomorrow", True),
        ("All done", False),
    ]


def test_single_completion_model_handles_all_enrichment_steps(spark, data_dir, out_dir):
    class StubChatModel(ChatModel):
        def reply(self, messages, options):
            instruction, text = (message["content"] for message in messages)
            if "DONE" in text:
                return "I would rather not say."
            replies = {
                "Translate": text.upper(),
                "Rate": " -0.5\n",
                "Say": '"Refund".',
                "Summarize": "Wants money.",
            }
            return replies[instruction.split()[0]]

    model = PromptedModel(StubChatModel())
    loads.transcripts_csv_load(spark, data_dir, out_dir)
    steps = model.translate, model.sentiment, model.classify, model.summarize
    assert collect_sorted(
        translation.enrich_transcripts(spark, data_dir, out_dir, *steps).drop("call_id")
    ) == [
        ("AGENT: HALLO\nCUSTOMER: GELD BACK TOMORROW", -0.5, "refund", "Wants money."),
        ("ALL DONE", None, None, "I would rather not say."),
    ]


def test_loaded_tickets_are_answered(spark, data_dir, out_dir):
    loads.tickets_csv_load(spark, data_dir, out_dir)
    assert collect_sorted(
        tickets.ticket_responses(spark, out_dir), "ticket_id", "ticket_category"
    ) == [("7", "Lost phone")]


def test_rag_answers_reuse_parsed_books_and_cached_replies(spark, data_dir, out_dir):
    books.parse_documents(
        spark,
        data_dir,
        out_dir,
        extractor=python_extractor(lambda scan: ["Bees make honey."]),
    )
    assert collect_sorted(books.page_chunks(spark, data_dir, out_dir)) == [
        ("books/scan.tif", 0, "Bees make honey.")
    ]
    for completer in (Completer(), Completer({"best-excerpt": EchoModel()})):
        answers_df = books.rag_book_answer(
            spark, data_dir, out_dir, completer=completer
        )
        assert collect_sorted(answers_df, "sources", "answer") == [
            ("books/scan.tif#0", "Page 0: Bees make honey.")
        ]


def test_embeddings_are_normalized_when_another_job_wrote_the_documents(
    spark, data_dir, out_dir
):
    assert collect_sorted(
        texts.rag_text_answer(spark, data_dir, out_dir), "item_id", "hit_ids"
    ) == [(5, "1")]
    assert texts.embed_corpus(
        spark, data_dir, out_dir
    ).first().embedding == pytest.approx(hash_embedding("tea tea time"))
