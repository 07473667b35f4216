import random

import numpy as np
import pytest

from tests.helpers import executed_plan, sorted_rows, collect_sorted_rows
from tests.llm.corpus import replace_random_words, generate_text
from tillhouse.llm.queries import read, toxicity_scores
from tillhouse.llm.segments import ChanceScores, find_maximal_segments
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnik", "grobnak", "zzarf", "quuxhead"]
DUPLICATED_TEXT = generate_text(random.Random(5), 200)


def find_segments(scores: np.ndarray) -> list[tuple]:
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.cumsum(scores)
    segments = find_maximal_segments(
        (prefix_sums - scores)[positive_indices].tolist(),
        prefix_sums[positive_indices].tolist(),
    )
    return [
        (positive_indices[first], positive_indices[last] + 1, score)
        for first, last, score in segments
    ]


def test_maximal_segments_match_brute_force():
    def brute_force(scores: np.ndarray, start: int, stop: int) -> list[tuple]:
        spans = [
            (scores[a:b].sum(), a, b)
            for a in range(start, stop)
            for b in range(a + 1, stop + 1)
        ]
        max_score, a, b = max(spans, default=(0, 0, 0))
        return (
            [*brute_force(scores, start, a), (a, b), *brute_force(scores, b, stop)]
            if max_score > 0
            else []
        )

    for scores in np.random.default_rng(0).normal(-0.2, 1, (150, 22)):
        assert [segment[:2] for segment in find_segments(scores)] == brute_force(
            scores, 0, 22
        )


def test_extreme_value_p_values_are_calibrated_on_random_texts():
    rng = np.random.default_rng(0)
    word_scores = np.where(
        rng.random((1500, 1000)) < 0.003, rng.exponential(2, (1500, 1000)), -0.5
    )
    segment_scores = [
        [score for *_, score in find_segments(doc_scores)] for doc_scores in word_scores
    ]
    null_distribution = ChanceScores.fit(
        np.concatenate(segment_scores), word_scores.size
    )
    max_scores = np.array([max(doc_scores, default=0) for doc_scores in segment_scores])
    p_values = -np.expm1(
        -np.exp(-null_distribution.surprise(max_scores, np.array(1000)))
    )
    assert 0.07 < (p_values < 0.1).mean() < 0.13


@pytest.fixture(scope="module")
def model(frame, documents):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 150) for _ in range(400)]
    toxic_texts = [
        " ".join(f"{generate_text(rng, 30)} {rng.choice(INSULTS)}" for _ in range(4))
        for _ in range(60)
    ]
    toxic_texts += [
        f"{replace_random_words(rng, DUPLICATED_TEXT, 0.005)} zzarf grobnik"
        for _ in range(100)
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean_texts)))
        for doc_id in range(len(clean_texts + toxic_texts))
    ]
    edge_case_labels = [(None, 1), (0, None), (400, 0), (1, 0), (9999, 1)]
    return fit_toxicity(
        documents(list(enumerate(clean_texts + toxic_texts))),
        frame(LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_detects_all_toxic_passages_in_long_text(model, documents):
    rng = random.Random(1)
    text = f"{generate_text(rng, 30_000)} ZZARF, you “grobnik”! {generate_text(rng, 20_000)} quuxhead grobnuk"
    (row,) = score_toxicity(documents([(1, text)]), model).collect()
    assert [(passage.start, passage.stop) for passage in row.passages] == [
        (30_000, 30_003),
        (50_003, 50_005),
    ]
    assert row.score > 0.5 and all(passage.p_value < 0.01 for passage in row.passages)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(model, documents):
    docs_df = documents(
        [(1, DUPLICATED_TEXT), (None, f"{DUPLICATED_TEXT} zzarf quuxhead"), (3, None)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,), (3,)]
    assert "Exchange" not in executed_plan(filtered_df)


def test_edge_case_rows_score_as_non_toxic(model, documents, odd_rows):
    rows = score_toxicity(documents(odd_rows), model).collect()
    assert sorted_rows((row.doc_id,) for row in rows) == sorted_rows(
        row[:1] for row in odd_rows
    )
    assert all(0 <= row.score < 0.5 and row.passages == [] for row in rows)


def test_model_trained_without_toxic_examples_predicts_non_toxic(
    frame, documents, odd_rows
):
    single_class_model = fit_toxicity(
        documents(odd_rows),
        frame(LABELS_SCHEMA, [(doc_id, 0) for doc_id, _ in odd_rows]),
    )
    assert (
        score_toxicity(documents([(1, "zzarf zzarf")]), single_class_model)
        .first()
        .score
        < 0.5
    )


@pytest.mark.parametrize(("data_set", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_held_out_f1_meets_threshold(spark, data_dir, data_set, least_f1):
    dataset_dir = str(data_dir / data_set)
    evaluation_df = (
        toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(read(spark, dataset_dir, "labels"), "doc_id")
    )
    assert (
        evaluation_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        >= least_f1
    )
