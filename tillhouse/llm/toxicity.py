"""Detect toxic passages as maximal scoring segments of word log-odds, and use them to score documents.

Scoring passages instead of averaging over a text keeps a toxic passage from being diluted by
non-toxic content. An extreme-value distribution corrects for segments that arise by chance in long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from tillhouse.llm.arrays import sizes_to_offsets, find_run_boundaries
from tillhouse.llm.documents import select_id_and_text, sanitize_text, restore_null_ids
from tillhouse.llm.lexicon import FOLDS, Lexicon, learn_lexicons
from tillhouse.llm.segments import ChanceScores
from tillhouse.llm.storage import materialize_to_scratch
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    chunks,
    map_chunks,
    map_partitions,
    ship_package,
)
from tillhouse.llm.words import Words

MAX_LABELLED = 30_000
MAX_TERMS = 100_000

_SHINGLE_WORDS = 5
_PASSAGE_FIELDS = ["start", "stop", "log_odds", "p_value"]
_SCORES_SCHEMA = """doc_id long, score double, n_words long,
    passages array<struct<start: long, stop: long, log_odds: double, p_value: double>>"""


def _compute_evidence(
    null_model: ChanceScores,
    text_indices: np.ndarray,
    scores: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Return log1p of the total surprise of each text's significant segments under the null model."""
    surprise = np.maximum(null_model.surprise(scores, n_words[text_indices]), 0)
    return np.log1p(np.bincount(text_indices, surprise, minlength=len(n_words)))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope with Newton's method. Two pseudo-observations keep them defined without labels."""
    design = np.column_stack([np.ones(len(evidence) + 2), [*evidence, 0.0, 4.0]])
    labels = np.array([*is_toxic, 0.0, 1.0])
    ridge = 0.01
    weights = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge * weights
        )
        weights += step / max(1.0, np.abs(step).max() / 2)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, a null distribution of segment scores, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: ChanceScores
    intercept: float
    slope: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's toxicity probability, word count and significant passages."""
        words = Words.folded(texts)
        segments = self.lexicon.segments(words)
        evidence = _compute_evidence(
            self.chance, segments.text, segments.score, words.counts
        )

        surprise = self.chance.surprise(segments.score, words.counts[segments.text])
        text_indices, *fields = (
            column[surprise > 0]
            for column in (*segments, -np.expm1(-np.exp(-surprise)))
        )
        offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        ).astype(np.int32)
        passages = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _PASSAGE_FIELDS)
        )
        return _logistic(self.intercept + self.slope * evidence), words.counts, passages


def _with_minhash(chunk: pa.RecordBatch) -> Columns:
    """Set `family` to each text's MinHash (its minimum shingle hash), which near-duplicates usually share."""
    hashes, text_indices, _ = Words.folded(chunk["text"]).windows(_SHINGLE_WORDS)
    minhashes = chunk["family"].to_numpy().copy()
    run_starts = find_run_boundaries(text_indices)[:-1]
    minhashes[text_indices[run_starts]] = np.minimum.reduceat(hashes, run_starts).view(
        np.int64
    )
    return minhashes, chunk["toxic"], chunk["text"]


def _select_training_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Select one text per MinHash and label, so a heavily duplicated toxic text can't make all its words look toxic."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled_df = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", xxhash64("text"))
    )
    return materialize_to_scratch(
        map_chunks(
            labelled_df, _with_minhash, "family long, toxic boolean, text string"
        )
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select(pmod("family", FOLDS).alias("fold"), "toxic", "text"),
        "toxicity-training",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on the documents joined by doc_id to the `toxic` flag in `labels`.

    Training uses at most `max_labelled` whole documents, sampled by id hash, and the vocabulary is
    limited to `max_terms` terms. Calibration scores each text with an out-of-fold lexicon.

    Null labels and labels with no matching document are ignored, and an id with conflicting labels
    counts as toxic. Without toxic examples, the model gives every text the same score below 0.5.
    """
    training_df = _select_training_texts(docs, labels, max_labelled)
    lexicon, fold_lexicons = learn_lexicons(training_df, max_terms)
    broadcast_lexicons = docs.sparkSession.sparkContext.broadcast(fold_lexicons)

    def score_out_of_fold(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            for fold, fold_lexicon in enumerate(broadcast_lexicons.value):
                holdout = chunk.filter(pc.equal(chunk["fold"], fold))
                words = Words.folded(holdout["text"])
                segments = fold_lexicon.segments(words)
                offsets = np.searchsorted(
                    segments.text, np.arange(holdout.num_rows + 1)
                ).astype(np.int32)
                yield holdout["toxic"], words.counts, pa.ListArray.from_arrays(
                    offsets, segments.score
                )

    cv_results = map_partitions(
        training_df,
        score_out_of_fold,
        "toxic boolean, n_words long, scores array<double>",
    ).toArrow()
    is_toxic = cv_results["toxic"].to_numpy()
    n_words = cv_results["n_words"].to_numpy()
    score_lists = cv_results["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_indices = score_lists.value_parent_indices().to_numpy()
    null_model = ChanceScores.fit(
        scores[~is_toxic[text_indices]], n_words[~is_toxic].sum()
    )
    return ToxicityModel(
        lexicon,
        null_model,
        *_fit_logistic(
            _compute_evidence(null_model, text_indices, scores, n_words), is_toxic
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each input row, returning doc_id, score (0 to 1), n_words and the significant passages.

    Each passage has word positions `start` and `stop`, its `log_odds`, and a `p_value`: the probability
    of a passage scoring at least as high in a non-toxic text of the same length. A passage is
    significant if fewer than one such passage is expected by chance.

    Scores depend only on the text, so duplicate rows score the same and ids may be null. A null or
    empty text has no passages and gets the baseline score for zero evidence. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = map_chunks(
        select_id_and_text(docs),
        lambda chunk: (chunk["doc_id"], *broadcast_model.value.score(chunk["text"])),
        _SCORES_SCHEMA,
    )
    return restore_null_ids(scored_df)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`. Preserves all columns and needs no shuffle."""
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.score(chunk["text"])[0]
            for chunk in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.filter(score_texts(sanitize_text(docs)) < threshold)
