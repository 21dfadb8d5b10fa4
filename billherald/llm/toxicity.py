"""Document toxicity scoring with a string-kernel support vector machine (SVM).

The SVM (:mod:`billherald.llm.kernel_svm`) is trained on labelled sentences, or on longer texts with only
document-level labels, and assigns each word a margin. Logistic calibration converts a text's highest word margins
into its score. Training uses a bounded sample; scoring reads every word and requires no shuffle.

To catch words split by spaces, each word is also scored on the windows it starts (:mod:`billherald.llm.letter_windows`).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, xxhash64

from billherald.llm.batches import map_column
from billherald.llm.documents import sample_ids, get_sampled_texts, select_texts
from billherald.llm.kernel_svm import (
    Bags,
    KernelSvmModel,
    segment_argmax,
    fit_svm,
    insert_random_letters,
)
from billherald.llm.letter_windows import LetterWindows
from billherald.operators.skew import lookup

MAX_TEXTS_PER_CLASS = 2_000
MAX_CHARACTERS_PER_CLASS = 4_000_000
# Number of highest-margin words used to score a text.
TOP_TOXIC_WORD_COUNT = 3

_FOLDS = 2


class ToxicityModel(NamedTuple):
    """The SVM (if both classes were seen), the minimum window prefix score and the :func:`_text_features` weights."""

    machine: KernelSvmModel | None
    least_opening: float
    curve: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = MAX_TEXTS_PER_CLASS,
    max_characters_per_class: int = MAX_CHARACTERS_PER_CLASS,
) -> ToxicityModel:
    """Train on a sample of the sentences or documents for which ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Whole texts are sampled by hash, subject to both limits. Null IDs and labels are ignored, an ID with conflicting
    labels is toxic, and texts are deduplicated. If either class has no text containing words, every score is 0.
    """
    doc_labels = labels.groupBy(expr("CAST(doc_id AS long) AS doc_id")).agg(
        expr("max(toxic = 1) AS toxic")
    )
    matched_labels = lookup(
        doc_labels, select_texts(documents).select("doc_id"), ["doc_id"], "left_semi"
    )
    toxic_ids, clean_ids = (
        sample_ids(matched_labels.filter(predicate), max_texts_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    texts = (
        get_sampled_texts(documents, toxic_ids.union(clean_ids))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    cumulative_length = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    candidates = texts.filter(length("text") <= max_characters_per_class).withColumn(
        "so_far", cumulative_length
    )
    sample = candidates.filter(col("so_far") <= max_characters_per_class).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("so_far", "ascending")])
    return fit_toxicity(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def fit_toxicity(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit the SVM on all texts and the calibration curve on out-of-fold margins.

    Calibration uses each toxic text twice: once unchanged and once with letters inserted into its toxic words.
    """
    windows = LetterWindows(texts)
    bags = Bags(windows.symbols, windows.words.places, windows.words.offsets, is_toxic)
    bags = bags.subset(np.diff(bags.offsets) > 0)
    if bags.toxic.all() or not bags.toxic.any():
        return ToxicityModel(None, 0.0, np.empty(0))

    def fit(train_bags: Bags) -> tuple[KernelSvmModel, float, np.ndarray]:
        fitted_svm = fit_svm(train_bags)
        threshold = windows.least_opening(
            fitted_svm, ~bags.toxic.repeat(np.diff(bags.offsets))
        )
        original_margins = windows.best(fitted_svm, threshold)[0]
        variants = (
            original_margins,
            _compute_obfuscated_margins(original_margins, bags, fitted_svm),
        )
        return (
            fitted_svm,
            threshold,
            np.stack(
                [_text_features(margins, bags.offsets) for margins in variants], axis=1
            ),
        )

    (svm, min_prefix_score, features), folds = (
        fit(bags),
        np.arange(len(bags.toxic)) % _FOLDS,
    )
    for fold in range(_FOLDS):
        train_bags = bags.subset(folds != fold)
        if train_bags.toxic.any() and not train_bags.toxic.all():
            features[folds == fold] = fit(train_bags)[2][folds == fold]
    examples = np.vstack([features[:, 0], features[bags.toxic, 1]])
    return ToxicityModel(
        svm,
        min_prefix_score,
        _fit_calibration_curve(examples, np.append(bags.toxic, bags.toxic[bags.toxic])),
    )


def _compute_obfuscated_margins(
    margins: np.ndarray, bags: Bags, svm: KernelSvmModel
) -> np.ndarray:
    """Return the word margins after inserting random letters into words whose original spelling scores as toxic."""
    toxic_indices = np.flatnonzero(margins > 0)
    toxic_indices = toxic_indices[
        svm.margins(bags.symbols[bags.places[toxic_indices]]) > 0
    ]
    obfuscated_symbols = insert_random_letters(
        bags.symbols[bags.places[toxic_indices]], np.random.default_rng(1)
    )
    obfuscated_margins = margins.copy()
    obfuscated_margins[toxic_indices] = svm.worst_forms(obfuscated_symbols)[1]
    return obfuscated_margins


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and ``worst_word`` (null if no word has a positive margin).

    The score is the probability that the text is toxic, assuming equal class priors. Null texts and texts without
    letters or digits score 0. Ties for ``worst_word`` go to the first word, and spaces and symbols are stripped from
    it. The broadcast model has a fixed size of 8 MB.

    Null or duplicate IDs, duplicate rows and very long texts get no special treatment. Extra columns
    are ignored, and empty input produces an empty result.
    """
    broadcast_svm = documents.sparkSession.sparkContext.broadcast(
        model.machine and tuple(model.machine)
    )
    calibration = model[1:]

    def score_batch(texts: pa.Array) -> dict:
        return score_texts(
            texts,
            ToxicityModel(
                broadcast_svm.value and KernelSvmModel(*broadcast_svm.value),
                *calibration,
            ),
        )

    return map_column(
        select_texts(documents), "text", score_batch, "score double, worst_word string"
    )


def score_texts(texts: pa.Array, model: ToxicityModel) -> dict[str, np.ndarray]:
    """Return the ``score`` and ``worst_word`` for each text in a batch."""
    scores = np.zeros(len(texts))
    worst_words = np.full(len(texts), None)
    if model.machine:
        windows = LetterWindows(texts)
        has_words = np.diff(windows.words.offsets) > 0
        offsets = np.unique(windows.words.offsets)
        margins, n_words = windows.best(model.machine, model.least_opening)
        top_indices = segment_argmax(margins, offsets)
        worst_words[has_words] = [
            windows.spell(i, n_words[i]) if margins[i] > 0 else None
            for i in top_indices
        ]
        scores[has_words] = _logistic(_text_features(margins, offsets) @ model.curve)
    return {"score": scores, "worst_word": worst_words}


def _text_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the log word count and the top words' excess over the clean margin (-1)."""
    excess = np.clip(margins + 1, 0, 2)
    columns = [np.ones(len(offsets) - 1), np.log10(np.diff(offsets))]
    for _ in range(TOP_TOXIC_WORD_COUNT):
        top_indices = segment_argmax(excess, offsets)
        columns.append(excess[top_indices])
        excess[top_indices] = 0
    return np.column_stack(columns)


def _fit_calibration_curve(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with balanced class weights and light L2 regularization."""
    weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([0.01, 10.0, *[1.0] * TOP_TOXIC_WORD_COUNT])
    for _ in range(30):
        probs = _logistic(features @ coefficients)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (probs - is_toxic)) + ridge @ coefficients
        )
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
