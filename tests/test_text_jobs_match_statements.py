"""Compare text, file and streaming jobs with their reference SQL statements on the columns SQL can express."""

import pytest

from tallyword.plans.corpus import books, texts
from tallyword.plans.invoices import extraction, review
from tallyword.plans.listings import catalogue
from tallyword.plans.staff import employees
from tallyword.plans.stage import inspection
from tallyword.plans.support import completions, labels, loads, tickets, translation
from tallyword.streaming import ingest, sales, search
from tests.helpers import assert_matches_statement

JOBS_WITH_SAME_STATEMENT_NAME = [
    translation.translate_transcripts,
    translation.translate_to_german,
    translation.product_complaint_report,
    labels.classify_damage_label,
    completions.flag_followups,
    completions.complete_options,
    completions.complete_guarded,
    completions.complete_chat,
    tickets.ticket_responses,
    tickets.compare_models,
    loads.tickets_csv_load,
    loads.transcripts_csv_load,
    employees.staff_salary_metrics,
    extraction.extract_invoices,
    extraction.invoice_vendor_spend,
    review.invoice_review_queue,
    catalogue.listing_search_index,
    catalogue.listing_search,
    catalogue.search_index_compaction,
    texts.bulk_complete,
    texts.summarize_documents,
    texts.json_key_profile,
    books.parse_documents,
    books.page_chunks,
    ingest.book_chunks_refresh,
    search.search_index_refresh,
]
STATEMENT_NAME_OVERRIDES = {
    completions.try_complete: "attempted_completions",
    tickets.finetune_dataset: "training_pairs",
    employees.staff_load: "staff_records",
    extraction.invoices_structured_load: "invoice_details",
    catalogue.listings_upsert: "current_listings",
    inspection.file_listing: "staged_file_sizes",
    ingest.invoice_stream_ingest: "invoice_headers",
    sales.daily_revenue_stream: "daily_revenue",
    sales.food_cost_stream: "food_cost_summary",
}


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_SAME_STATEMENT_NAME, *STATEMENT_NAME_OVERRIDES]
)
def test_job_matches_sql_statement(request, result_of, any_data, job):
    assert_matches_statement(
        result_of(request.function, job, any_data),
        STATEMENT_NAME_OVERRIDES.get(job, job.__name__),
        any_data,
    )
