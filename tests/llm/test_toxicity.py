"""Tests for the toxicity classifier, using synthetic text with invented words as insults."""

import random

import pyarrow as pa

from millrace.llm import convnet
from millrace.llm.toxicity import (
    Classifier,
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    evaluate_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grolk", "snarfle", "blétch"]


def make_text_with_phrase(phrase: str, seed: int, length: int = 80) -> str:
    words = generate_words(length, seed, vocabulary=500)
    words.insert(random.Random(seed).randrange(length), phrase)
    return " ".join(words)


def make_labelled_docs(count: int) -> tuple[list[tuple], list[tuple]]:
    is_toxic = [i % 4 == 0 for i in range(count)]
    docs = [
        (i, make_text_with_phrase(INSULTS[i % 3] * is_toxic[i], i), "en")
        for i in range(count)
    ]
    return docs, [(i, int(label)) for i, label in enumerate(is_toxic)]


def test_drop_toxic_scores_unseen_texts_in_full_and_preserves_other_columns(frame):
    docs, labels = make_labelled_docs(300)
    long_text = " ".join(generate_words(100_000, seed=1, vocabulary=500))
    clean = [
        (1000 + i, text, None) for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    clean += [clean[3], (None, "harmless", "en")]
    toxic = [
        (2000, f"{long_text} grolk", "en"),
        (2001, "BLÉTCH!", "xx"),
        (None, "a snarfle.", None),
    ]
    df = frame(
        f"{DOCS_SCHEMA}, score string", *((*row, "own") for row in docs + clean + toxic)
    )

    clean_df = drop_toxic(
        df, frame(LABELS_SCHEMA, *labels, (0, 0), (None, 1), (1, None), (9999, 1))
    )

    expected = [row for row, (_, label) in zip(docs, labels) if not label] + clean
    assert_rows(clean_df, [(*row, "own") for row in expected])


def test_training_respects_sample_limits_and_is_deterministic(frame):
    docs, labels = make_labelled_docs(300)
    config = TrainingConfig(max_rows_per_class=20, max_bytes_per_class=4_000)
    model, reordered_model = (
        fit_classifier(frame(DOCS_SCHEMA, *rows), frame(LABELS_SCHEMA, *labels), config)
        for rows in (docs, docs[::-1])
    )
    assert (
        0
        < sum(len(docs[i][1]) for i in model.sampled_ids["doc_id"].to_pylist())
        <= 8_000
    )
    assert (model.net.table == reordered_model.net.table).all()


def test_wider_filters_learn_word_order():
    def make_texts(phrase: str, seeds: range) -> pa.Array:
        return pa.array(
            [make_text_with_phrase(phrase, seed, length=10) for seed in seeds]
        )

    examples = [
        convnet.tokenize(make_texts(phrase, range(400)))
        for phrase in ("off buzz", "buzz off")
    ]
    net = convnet.train(*examples, prior_odds=1)
    assert (
        net.probabilities(make_texts("buzz off", range(400, 500))) > 0.5
    ).mean() > 0.9
    assert (
        net.probabilities(make_texts("off buzz", range(400, 500))) < 0.5
    ).mean() > 0.9


def test_thresholds_are_calibrated_per_language_on_held_out_rows(frame):
    lang_scores = {
        "high": (0.605, 0.9),
        None: (0.01, 0.105),
        "plain": (0.1, 0.9),
        "sampled": (0.7, 0.8),
    }
    cases = [
        (lang, label) for lang in lang_scores for label in (0, 1) for _ in range(5)
    ]
    scores = [
        (i, lang, lang_scores[lang][label]) for i, (lang, label) in enumerate(cases)
    ]
    thresholds_df = calibrate_thresholds(
        frame("doc_id bigint, lang string, score double", *scores),
        frame(LABELS_SCHEMA, *((i, label) for i, (_, label) in enumerate(cases))),
        Classifier(None, pa.table({"doc_id": [len(cases) - 1]})),
    )
    assert_rows(thresholds_df, [("high", 0.61), (None, 0.1), ("plain", 0.3)])


def test_rejects_nothing_without_labels_and_handles_empty_input(frame):
    result_df = evaluate_toxicity(
        frame(DOCS_SCHEMA, (1, "grolk", "en"), (2, None, None)), frame(LABELS_SCHEMA)
    )
    assert_rows(result_df.select("doc_id", "rejected"), [(1, False), (2, False)])
    assert evaluate_toxicity(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA, (1, 1))).isEmpty()
