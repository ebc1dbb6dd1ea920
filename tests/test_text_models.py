"""Tests for the bundled text models: exact results on synthetic text and quality thresholds on the sample tables."""

import json
import os
from collections import Counter
from datetime import date
from statistics import mean

import pytest
import regex
import sentencepiece
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyword.models.classification import Label, by_examples, by_label_words, classify
from tallyword.models.sentiment import lexicon_sentiment
from tallyword.models.summary import key_sentences
from tallyword.models.translation import GlossaryTranslator
from tallyword.operators.cue_scores import classify_by_examples
from tallyword.operators.fine_tuning import fine_tune, with_completion
from tallyword.operators.label_pipeline import LabelPipeline
from tallyword.operators.text_classifier import (
    TextClassifier,
    label_scores,
    train_and_predict_labels,
)
from tallyword.plans.support import completions, labels, tickets, translation
from tallyword.sources.inputs import read_input
from tallyword.sources.model_store import ModelStore
from tallyword.sources.table import Table
from tests.helpers import (
    apply,
    make_df,
    get_executed_plan,
    collect_sorted,
    write_inputs,
)

GLOSSARY = [
    ("1", "gut", None, "de"),
    ("2", "gut", "good", "de"),
    ("3", "gut", "well", "de"),
    ("4", "good", "twice", "de"),
    ("5", "bon", "good", "fr"),
    ("6", "tschüss", "bye", "de"),
]


def has_letters(text):
    return bool(regex.search(r"\p{L}", text or ""))


def spelled(number):
    """Encode a number as a unique synthetic word by mapping its digits to letters."""
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def collect_with_calls(spark, data_dir, result_df):
    return result_df.join(
        read_input(spark, data_dir, "call_transcripts"), "call_id"
    ).collect()


def test_translates_glossary_words_once_and_preserves_other_text(spark):
    glossary_df = make_df(
        spark, "code string, word string, english string, language string", GLOSSARY
    )
    translator = GlossaryTranslator(glossary_df)

    def translate(texts, source, target):
        df = translator(
            make_df(spark, "id int, text string", list(enumerate(texts))),
            "text",
            "out",
            source,
            target,
        )
        return [row.out for row in df.orderBy("id").collect()]

    texts = ["GUT,\tbon! Gute gut2 TSCHÜSS", "tschüss", "", None, "bon", "bon"]
    expected = [
        ("good,\tgood! Gute good2 bye", 4),
        ("tschüss", 0),
        ("", 0),
        None,
        ("good", 1),
        ("good", 1),
    ]
    assert translate(texts, None, "en") == expected
    assert translate(["gut bon"], "fr", "en") == [("gut good", 1)]
    assert translate(["Good, well"], "en", "de") == [("gut, gut", 2)]
    assert translate(["bon"], "fr", "de") == [("gut", 1)]


def test_sentiment_handles_negation(spark):
    texts = [
        "Great food, LOVELY staff",
        "Not bad at all",
        "It was a meal",
        "Neither great nor terrible",
        "Wasn't good",
    ]
    assert apply(spark, lexicon_sentiment, [*texts, None]) == [
        2 / 3,
        0.5,
        0.0,
        0.0,
        -0.5,
        None,
    ]


def test_classification_breaks_ties_by_label_order(spark):
    texts = ["SEAM seam, torn", "zipper seam", "", None]
    predictions = apply(
        spark,
        lambda text: classify(text, ["Broken zipper", "torn seam"], by_label_words),
        texts,
    )
    assert predictions == [
        ("torn seam", 2),
        ("Broken zipper", 1),
        ("Broken zipper", 0),
        None,
    ]
    assert apply(spark, lambda text: classify(text, [], by_label_words), ["any"]) == [
        None
    ]


def test_classifier_uses_few_shot_examples(spark):
    choices = [
        Label("Billing", "charges", ("I was charged twice",)),
        Label("Shipping", examples=("I want my parcel",)),
    ]
    texts = [
        "Where is my parcel?",
        "Not charged twice, just a late parcel",
        "Why was I charged?",
    ]
    predictions = apply(
        spark, lambda text: classify(text, choices, by_examples)["label"], texts
    )
    assert predictions == ["Shipping", "Shipping", "Billing"]


def test_large_example_set_is_not_truncated(spark):
    examples = [("Billing", f"charged {spelled(i)}", i) for i in range(20_000)]
    examples = make_df(
        spark,
        "label string, text string, precedence int",
        [*examples, ("Shipping", "parcel", 20_000)],
    )
    texts_df = make_df(spark, "text string", [("my parcel",), ("no idea",), (None,)])
    labeled_df = classify_by_examples(texts_df, col("text"), examples, "label")
    assert collect_sorted(labeled_df) == [
        ("my parcel", "Shipping"),
        ("no idea", "Billing"),
        (None, None),
    ]


def test_join_based_and_inline_few_shot_classifiers_agree(spark, tiny_data):
    inline_df = translation.classify_few_shot(spark, tiny_data, classifier=by_examples)
    assert collect_sorted(
        translation.classify_few_shot(spark, tiny_data)
    ) == collect_sorted(inline_df)


def test_summaries_keep_top_sentences_in_original_order(spark):
    texts = [
        "Odd one.\n  Tea time. 42! Tea? Rare words here. Time for tea",
        "a.b c",
        "?! 1",
        None,
    ]
    assert apply(spark, key_sentences, texts) == [
        (5, "Tea time. Tea? Time for tea"),
        (1, "a.b c"),
        (0, ""),
        None,
    ]


def test_token_counts_match_reference_tokenizers(spark, tmp_path, tiny_data):
    texts = ["", " ", "<|endoftext|> <s></s>", "é 🙂 谢谢\r\n\n  x", "I'LL " * 3_000]
    texts += [
        text
        for (text,) in collect_sorted(
            read_input(spark, tiny_data, "call_transcripts"), "transcript"
        )
        if text
    ]
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    piece_bpe = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    expected = [
        len(ids)
        for t in texts
        for ids in (byte_bpe.encode(t, add_special_tokens=False), piece_bpe.encode(t))
    ]

    calls = [
        {"call_id": n, "transcript": text} for n, text in enumerate([*texts, None])
    ]
    counts_df = labels.count_tokens(
        spark, write_inputs(tmp_path, call_transcripts=calls)
    )
    assert [count for _, _, count in collect_sorted(counts_df)] == [
        *expected,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="unknown vocabulary"):
        labels.count_tokens(spark, tiny_data, ["nope"])


def test_duplicate_transcript_is_billed_in_earliest_month(spark, tmp_path):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    rows = [
        (may, "one two three"),
        (june, "one two three"),
        (june, "one"),
        (june, "one"),
        (None, "one"),
        (may, None),
    ]
    calls = [
        {"call_id": call_id, "date_created": day, "transcript": text}
        for call_id, (day, text) in enumerate(rows)
    ]
    budget_df = labels.token_budget(
        spark, write_inputs(tmp_path, call_transcripts=calls), context_window=2
    )
    assert collect_sorted(budget_df) == [
        (may, 1, 3, 1, 3, 3, 1),
        (june, 3, 5, 1, 1, 3, 1),
        (None, 1, 1, 0, 0, 1, 0),
    ]


def test_detects_transcript_languages(spark, any_data):
    calls = collect_with_calls(spark, any_data, labels.detect_language(spark, any_data))
    assert all(
        bool(call.detected_language) == has_letters(call.transcript) for call in calls
    )
    for language in ("English", "German", "French"):
        detected = [
            call.detected_language
            for call in calls
            if call.language == language and call.detected_language
        ]
        assert detected.count(language) > 0.9 * len(detected)


def test_review_sentiment_scores_agree_with_stored_labels(spark, any_data):
    reviews = labels.review_sentiment(spark, any_data).collect()
    assert all(
        (review.sentiment_score is not None) == has_letters(review.review_text)
        for review in reviews
    )
    negative, neutral, positive = (
        [
            review.sentiment_score
            for review in reviews
            if review.sentiment == label and has_letters(review.review_text)
        ]
        for label in ("Negative", "Neutral", "Positive")
    )
    assert (
        -1 <= min(negative)
        and mean(negative) < mean(neutral) < mean(positive)
        and max(positive) <= 1
    )
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in positive for neg in negative)
        > 0.85
    )


def test_few_shot_classifier_distinguishes_refunds_from_replacements(spark, any_data):
    translated_df = translation.translate_transcripts(spark, any_data)
    calls = (
        translation.classify_few_shot(spark, any_data)
        .join(translated_df, "call_id")
        .collect()
    )
    assert all(bool(call.label) == has_letters(call.en_transcript) for call in calls)
    patterns = {
        "Refund": "money back|full amount|the payment",
        "Replacement": "send new|a replacement|exchange",
    }
    for label, pattern in patterns.items():
        assert (
            mean(
                call.label == label
                for call in calls
                if regex.search(pattern, call.en_transcript or "")
            )
            > 0.75
        )


def test_enriched_calls_have_sensible_values(spark, any_data):
    calls = translation.enrich_transcripts(spark, any_data).collect()
    readable = [call for call in calls if has_letters(call.en_transcript)]
    assert all(
        call[2:] == (None, None, None)
        for call in calls
        if not has_letters(call.en_transcript)
    )
    assert all(
        0 < len(c.en_call_summary) <= len(c.en_transcript) and abs(c.sentiment) <= 1
        for c in readable
    )
    assert 2 * sum(len(call.en_call_summary) for call in readable) < sum(
        len(call.en_transcript) for call in readable
    )

    def filter_calls(phrase):
        return [call for call in readable if phrase in call.en_transcript]

    assert mean(call.intent == "refund" for call in filter_calls("money back")) > 0.8
    assert mean(call.intent == "replacement" for call in filter_calls("send new")) > 0.8
    assert mean(c.sentiment for c in filter_calls("angry")) < mean(
        c.sentiment for c in filter_calls("happy")
    )


def test_enrichment_resumes_after_last_completed_stage(spark, tiny_data, tmp_path):
    def interrupt(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        translation.enrich_transcripts(
            spark, tiny_data, str(tmp_path), summarizer=interrupt
        )
    assert Table(spark, f"{tmp_path}/call_transcripts").read().columns[-2:] == [
        "sentiment",
        "intent",
    ]
    df = translation.enrich_transcripts(
        spark, tiny_data, str(tmp_path), translator=interrupt, sentiment=interrupt
    )
    assert collect_sorted(df) == collect_sorted(
        translation.enrich_transcripts(spark, tiny_data)
    )


def test_structured_summary_extracts_product_name(spark, any_data):
    calls = collect_with_calls(
        spark, any_data, completions.structured_summary(spark, any_data)
    )
    assert all((call.raw_reply is None) == (call.transcript is None) for call in calls)
    assert all(
        json.loads(call.raw_reply).get("defect") == call.defect
        for call in calls
        if call.raw_reply
    )
    assert all(
        0 < len(call.summary.split()) < 200
        for call in calls
        if has_letters(call.transcript)
    )
    calls_with_product = [
        call
        for call in calls
        if call.product and call.product in (call.transcript or "")
    ]
    assert mean(call.product_name == call.product for call in calls_with_product) > 0.95


def test_structured_summary_extracts_rarest_product_and_defect_at_high_cardinality(
    spark, tmp_path
):
    calls = [
        {"call_id": n, "product": f"p{n // 2}", "damage_type": f"d{n // 2}"}
        for n in range(240_000)
    ]
    calls.append(
        {
            "call_id": -1,
            "product": "Zinc Tent",
            "damage_type": "zip",
            "transcript": "My zinc tent has no zip",
        }
    )
    summaries_df = completions.structured_summary(
        spark, write_inputs(tmp_path, call_transcripts=calls)
    )
    assert collect_sorted(
        summaries_df.filter("call_id = -1"), "product_name", "defect"
    ) == [("Zinc Tent", "zip")]


def test_classifier_distinguishes_many_labels_by_rare_features(spark, tmp_path):
    rows = [
        (f"{prefix} x{spelled(i)}", str(i)) for i in range(700) for prefix in "mnopq"
    ]
    classifier = TextClassifier.train(
        make_df(spark, "text string, label string", rows),
        "text",
        "label",
        f"{tmp_path}/m",
    )
    eval_df = make_df(
        spark,
        "text string, label string",
        [(f"x{spelled(n)} it is", str(n)) for n in range(700)],
    )
    assert (
        classifier.predict(eval_df, "text", "guess").filter("guess = label").count()
        == 700
    )


@pytest.mark.parametrize(
    "job", [labels.damage_type_model, tickets.distill_ticket_classifier]
)
def test_classifier_generalizes_to_held_out_texts(spark, any_data, tmp_path, job):
    results = [row[-3:] for row in job(spark, any_data, str(tmp_path)).collect()]
    train_label_counts = Counter(
        label for label, split, _ in results if split == "train"
    )
    held_out = [
        (label, predicted) for label, split, predicted in results if split == "eval"
    ]
    assert all(predicted in train_label_counts for _, _, predicted in results)
    assert all((label is None) == (split == "unlabeled") for label, split, _ in results)

    record = ModelStore(spark, f"{tmp_path}/models").history().first()
    assert record.accuracy == pytest.approx(
        mean(label == predicted for label, predicted in held_out)
    )
    [(majority_label, _)] = train_label_counts.most_common(1)
    assert record.baseline_accuracy == pytest.approx(
        mean(label == majority_label for label, _ in held_out)
    )
    assert record.accuracy > 0.8 > record.baseline_accuracy


def test_distilled_model_loads_as_pipeline_model_and_predicts_without_shuffle(
    spark, small_data, tmp_path
):
    result_df = tickets.distill_ticket_classifier(spark, small_data, str(tmp_path))
    assert "Exchange" not in get_executed_plan(result_df)
    details = ModelStore(spark, f"{tmp_path}/models").details("ticket-categories")
    model = PipelineModel.load(details["path"])
    assert str(model.stages[2].getSmoothing()) == max(
        details["validation"], key=details["validation"].get
    )
    rescored_df = model.transform(result_df.select(col("request").alias("text")))
    assert collect_sorted(rescored_df, "text", "predicted_label") == collect_sorted(
        result_df, "request", "predicted_label"
    )


@pytest.mark.parametrize("kind", [TextClassifier, LabelPipeline])
@pytest.mark.parametrize("label, predicted", [(None, None), ("only", "only")])
def test_training_handles_zero_or_one_label(spark, tmp_path, label, predicted, kind):
    df = make_df(
        spark,
        "text string, label string",
        [(text, label) for text in [*"abcdefgh", "?", None]],
    )
    result_df = train_and_predict_labels(
        df, "text", "label", "guess", "any", str(tmp_path), kind=kind
    )
    assert collect_sorted(result_df, "text", "guess") == [
        (text, predicted) for text in "abcdefgh"
    ]


def test_label_scores_cover_actual_and_predicted_labels(spark):
    predictions_df = make_df(
        spark,
        "label string, guess string",
        [("a", "a"), ("a", "b"), ("a", None), ("c", "a")],
    )
    expected = [
        ("a", 3, 2, 1, 1 / 2, 1 / 3),
        ("b", 0, 1, 0, 0, None),
        ("c", 1, 0, 0, None, 0),
    ]
    assert collect_sorted(label_scores(predictions_df, "label", "guess")) == expected


def test_classification_report_totals_match_recorded_accuracy(
    spark, small_data, tmp_path
):
    report = tickets.ticket_classifier_report(
        spark, small_data, str(tmp_path)
    ).collect()
    record = ModelStore(spark, f"{tmp_path}/models").history().first()
    assert (
        sum(row.labeled_rows for row in report)
        == sum(row.predicted_rows for row in report)
        == record.eval_rows
    )
    assert sum(row.correct_rows for row in report) == pytest.approx(
        record.accuracy * record.eval_rows
    )


def test_fine_tuned_model_learns_training_completions(spark, tmp_path):
    pairs = [("greet", "good day to you")] * 3 + [
        ("greet", "good night"),
        ("part", "good bye"),
    ]
    pairs += [("loop", "la la la la la la la")]
    schema = "prompt string, completion string"
    store = ModelStore(spark, str(tmp_path))
    fine_tune(
        make_df(spark, schema, pairs),
        make_df(spark, schema, [("greet", "good day to them")]),
        store,
        "polite",
    )

    prompts_df = make_df(
        spark, "prompt string", [("greet",), ("loop",), ("part",), ("unseen",), (None,)]
    )
    replies = [
        reply
        for _, reply in collect_sorted(
            with_completion(prompts_df, store, "polite", "reply")
        )
    ]
    assert replies == [
        "good day to you",
        "la la la",
        "good bye",
        "good day to you",
        None,
    ]
    assert collect_sorted(store.history(), "name", "eval_rows", "accuracy") == [
        ("polite", 5, 0.6)
    ]
    with pytest.raises(LookupError, match="polite"):
        with_completion(prompts_df, store, "rude", "reply")


def test_fine_tune_selects_best_eval_f1_and_does_not_truncate_reply(spark, tmp_path):
    reply = "we say of the " + " ".join(map(spelled, range(300))) + " of the"
    df = make_df(spark, "prompt string, completion string", [("long", reply)])
    store = ModelStore(spark, str(tmp_path))
    fine_tune(df, df, store, "best", memories=(2, 3))
    details = store.details("best")
    assert (
        details["memory"] == 3
        and details["eval_f1"]["2"] < details["eval_f1"]["3"] == 1
    )
    assert with_completion(df, store, "best", "reply").first().reply == reply


def test_requests_with_same_category_and_channel_get_distinct_replies(spark, tmp_path):
    replies = {
        "My phone was stolen": "We barred the handset.",
        "My phone fell into water": "A new one ships today.",
    }
    examples = [
        (i, f"{request} in {spelled(i)}", "Text Message", f"Hi! {reply} Bye.")
        for i in range(20)
        for request, reply in replies.items()
    ]
    rows = [
        {"request": text, "contact_preference": "Text message"}
        for text in ("A stolen phone!", "Phone in water")
    ]
    rows.append({"request": "Write to me", "contact_preference": "Email"})
    data_dir = write_inputs(tmp_path, reply_examples=examples, support_tickets=rows)
    responses_df = tickets.finetune_response_model(spark, data_dir).filter(
        "split = 'ticket'"
    )
    *responses, fallback_response = [row[-1] for row in collect_sorted(responses_df)]
    assert (
        responses == [f"Hi! {reply} Bye." for reply in replies.values()]
        and fallback_response in responses
    )


def test_fine_tuned_responder_generates_channel_appropriate_replies(
    spark, small_data, tmp_path
):
    responses_df = tickets.finetune_response_model(spark, small_data, str(tmp_path))
    rows = responses_df.withColumn("fits", tickets.fits_channel()).collect()
    assert (
        sum(row.split == "ticket" for row in rows)
        == read_input(spark, small_data, "support_tickets").count()
    )
    assert all(
        bool(row.response) == (row.split != "train" and None not in row[3:6])
        for row in rows
    )
    answered_rows = [
        row
        for row in rows
        if row.response and row.contact_preference in ("Text Message", "Email")
    ]
    assert (
        mean(row.fits for row in answered_rows) > 0.9
        and len({row.response for row in rows}) > 25
    )

    replies = dict(
        collect_sorted(
            read_input(spark, small_data, "reply_examples"), "example_id", "reply"
        )
    )
    f1_scores = {}
    for row in (row for row in rows if row.split == "eval"):
        actual, expected = (
            set(regex.findall(r"\p{L}+", t.lower()))
            for t in (row.response, replies[row.example_id])
        )
        f1_scores.setdefault(row.request, []).append(
            2 * len(actual & expected) / (len(actual) + len(expected))
        )
    recorded_f1 = ModelStore(spark, f"{tmp_path}/models").details("ticket-responder")[
        "eval_f1"
    ]
    assert (
        0.55
        <= mean(map(mean, f1_scores.values()))
        == pytest.approx(max(recorded_f1.values()))
    )
    assert f1_scores.keys().isdisjoint(
        row.request for row in rows if row.split == "train"
    )

    # The model is not trained on ticket labels, but most tickets that get the same reply should share a label.
    labels_df = (
        read_input(spark, small_data, "support_tickets")
        .select("request", "teacher_label")
        .dropna()
        .distinct()
    )
    joined_df = labels_df.join(
        responses_df.select("request", "response").distinct(), "request"
    )
    majority_counts_df = (
        joined_df.groupBy("response", "teacher_label")
        .count()
        .groupBy("response")
        .max("count")
    )
    assert majority_counts_df.groupBy().sum().first()[0] > 0.75 * joined_df.count()
    record = ModelStore(spark, f"{tmp_path}/models").history().first()
    assert record.accuracy > 0.5 > record.baseline_accuracy
