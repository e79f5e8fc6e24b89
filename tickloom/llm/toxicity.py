"""A toxicity classifier that deobfuscates text before scoring it.

Training learns a lexicon of words and prefixes that are strongly overrepresented in toxic examples. A logistic
regression maps a text's lexicon matches to a probability. It is fitted on out-of-fold matches, from lexicons
trained without the example, so that scores are calibrated for unseen text.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, cache_per_worker, temp_column_name
from tickloom.llm.character_model import CharacterModel, fit_character_model
from tickloom.llm.deobfuscation import SLICE_BYTES, Deobfuscator, with_restored_text
from tickloom.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from tickloom.sources.scratch import (
    clearing_intermediates,
    clearing_shuffles,
    materialize,
)

THRESHOLD = 0.3

_PREDICTION_SCHEMA = "score double, toxic_words array<string>"
_STEM_LENGTHS = range(3, 8)
_WORDS_PER_STEM = (
    3  # Minimum distinct words per stem, so that "loser" alone does not flag "lost"
)
_FOLDS = 5
_PRIOR_ODDS = 2e-5  # Prior odds that a given term is toxic
_PRIOR_PRECISION = 6  # The fraction of a toxic term's occurrences in toxic texts has a Beta(this value, 1) prior
_SHARPNESS = (
    4  # Precision exponent; heavily downweights terms that also occur in clean texts
)
_PRIOR_COEFFICIENTS = (
    -4.5,
    2.5,
    2.0,
    2.0,
)  # Intercept, then the three features from ``Lexicon.evidence``
_PRIOR_STRENGTH = 0.3
_NEWTON_STEPS = 50


class Lexicon:
    """Matches weighted terms. A term matches a word prefix, or a whole word if it ends in a space."""

    def __init__(self, weights: Mapping[str, float]):
        self._terms = Automaton()
        for term, weight in weights.items():
            self._terms.add_word(f" {term}", (len(term), weight))
        self._terms.make_automaton()

    def evidence(self, restored_text: str) -> tuple[list[float], list[str]]:
        """Return the match features (log total weight, max weight, log density) and flagged words of a text."""
        padded, weight_at = f" {restored_text} ", {}
        for end, (length, weight) in (
            self._terms.iter(padded) if len(self._terms) else ()
        ):
            weight_at[end - length + 1] = max(
                weight, weight_at.get(end - length + 1, 0)
            )
        matches = Counter(
            (padded[start : padded.index(" ", start)], weight)
            for start, weight in weight_at.items()
        )
        total_weight = sum(
            weight * min(count, 2) for (_, weight), count in matches.items()
        )  # Dampen repeated lines
        density = 100 * total_weight / (restored_text.count(" ") + 1)
        features = [
            math.log1p(total_weight),
            max(weight_at.values(), default=0.0),
            math.log1p(density),
        ]
        return features, sorted(word for word, weight in matches if weight >= THRESHOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the character model for deobfuscation, term weights and regression coefficients."""

    characters: CharacterModel
    terms: dict[str, float]
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and a classifier for ``label`` on at most ``max_examples`` of them.

    See ``sample_labelled_examples`` for label edge cases. The lexicon has at most ``max_terms`` terms. If there
    are no toxic examples, it is empty and every text scores near 0.
    """
    with clearing_intermediates(), clearing_shuffles(docs.sparkSession):
        char_model = fit_character_model(docs)
        sample_df = with_restored_text(
            sample_labelled_examples(docs, labels, label, max_examples), char_model
        )
        fold = F.pmod(F.hash("doc_id"), F.lit(_FOLDS)).alias("fold")
        train_df = materialize(
            sample_df.select("doc_id", "label", "restored", fold), "examples"
        )
        terms, counts = _count_terms(train_df, max_terms)
        totals = counts.sum(axis=2)
        held_out_weights = [
            _compute_term_weights(terms, totals - counts[:, :, fold])
            for fold in range(_FOLDS)
        ]
        return ToxicityModel(
            char_model,
            _compute_term_weights(terms, totals),
            _calibrate(train_df, held_out_weights),
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``toxic_words``, its flagged words after deobfuscation.

    Existing columns with those names are replaced. The score depends only on the text; null or empty text has no
    matches. Preserves all rows and does not shuffle. The broadcast model is bounded in size.
    """
    temp_col = temp_column_name()
    scored_df = _with_prediction(docs, model, temp_col)
    return scored_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("score", "toxic_words")}
    ).drop(temp_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    temp_col = temp_column_name()
    return (
        _with_prediction(docs, model, temp_col)
        .filter(F.col(temp_col)["score"] < threshold)
        .drop(temp_col)
    )


def _with_prediction(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    get_resources = cache_per_worker(
        docs.sparkSession,
        lambda: (Deobfuscator(model.characters), Lexicon(model.terms)),
    )
    coefficients = model.coefficients

    def predict_batch(texts: list[bytes]) -> list[tuple[float, list[str]]]:
        deobfuscator, lexicon = get_resources()
        features, words = zip(*map(lexicon.evidence, deobfuscator.restore(texts)))
        return list(
            zip(_probabilities(_with_intercept(features), coefficients).tolist(), words)
        )

    return docs.withColumn(
        output_col,
        map_texts(predict_batch, _PREDICTION_SCHEMA, "text", limit=SLICE_BYTES),
    )


def _count_terms(train_df: DataFrame, max_terms: int) -> tuple[list[str], np.ndarray]:
    """Return the top candidate terms and their counts by (term, clean/toxic, fold). The empty term counts all words.

    Toxic examples are deduplicated by bigram, so that copies of one text cannot make all its words look toxic.
    """
    words = F.split("restored", " ")
    clean_df = train_df.filter(F.col("label") < 0.5).select(
        F.explode(words).alias("word"), "fold"
    )
    bigrams = F.arrays_zip(
        words.alias("word"), F.slice(words, 2, F.size(words)).alias("following")
    )
    toxic_df = (
        train_df.filter(F.col("label") >= 0.5)
        .select("doc_id", "fold", F.inline(bigrams))
        .filter(~F.col("word").eqNullSafe(F.col("following")))
        .groupBy("word", "following")
        .agg(F.min_by("fold", "doc_id").alias("fold"))
    )
    df = clean_df.union(toxic_df.select("word", F.col("fold") + _FOLDS))
    count_cols = [f"uses{i}" for i in range(2 * _FOLDS)]
    by_word_df = df.groupBy("word").agg(
        *(F.count_if(F.col("fold") == i).alias(c) for i, c in enumerate(count_cols))
    )

    stems = [
        F.when(F.length("word") >= size, F.substring("word", 1, size))
        for size in (0, *_STEM_LENGTHS)
    ]
    terms = F.explode(F.array(*stems, F.concat("word", F.lit(" ")))).alias("term")
    clean_count = sum(map(F.col, count_cols[:_FOLDS]))
    toxic_count = sum(map(F.col, count_cols[_FOLDS:]))
    aggregates = [
        F.count_if(toxic_count > 0).alias("toxic_words"),
        *(F.sum(c).alias(c) for c in count_cols),
    ]
    by_term_df = (
        by_word_df.select(terms, *count_cols).dropna().groupBy("term").agg(*aggregates)
    )
    is_total = F.col("term") == ""
    count_diff = toxic_count - clean_count
    has_support = (count_diff > 1) & (
        F.col("term").endswith(" ") | (F.col("toxic_words") >= _WORDS_PER_STEM)
    )
    top_terms = (
        by_term_df.filter(is_total | has_support)
        .orderBy(~is_total, -count_diff, "term")
        .limit(max_terms + 1)
    )
    top_terms = top_terms.select("term", *count_cols).collect()
    return [row.term for row in top_terms], np.array(
        [row[1:] for row in top_terms], np.int64
    ).reshape(-1, 2, _FOLDS)


def _compute_term_weights(terms: list[str], counts: np.ndarray) -> dict[str, float]:
    """Weight each term by its probability of being toxic, scaled by its precision, given (clean, toxic) counts."""
    if not terms or not counts[0].all():
        return {}
    log_base_rates = np.log(counts[0] / counts[0].sum())
    weights = {}
    for term, (n_clean, n_toxic) in zip(terms[1:], counts[1:].tolist()):
        toxic_log_likelihood = _log_beta(
            n_toxic + _PRIOR_PRECISION, n_clean + 1
        ) - _log_beta(_PRIOR_PRECISION, 1)
        log_odds = (
            math.log(_PRIOR_ODDS)
            + toxic_log_likelihood
            - log_base_rates @ (n_clean, n_toxic)
        )
        precision = (n_toxic + _PRIOR_PRECISION) / (
            n_toxic + n_clean + _PRIOR_PRECISION + 1
        )
        weights[term] = float(_sigmoid(log_odds)) * precision**_SHARPNESS
    return weights


def _calibrate(
    train_df: DataFrame, held_out_weights: list[dict[str, float]]
) -> np.ndarray:
    """Fit the logistic regression with damped Newton steps. The prior matters only where examples are scarce."""
    get_lexicons = cache_per_worker(
        train_df.sparkSession, lambda: list(map(Lexicon, held_out_weights))
    )

    def extract_features(texts: list[bytes], folds: list[int]) -> list[list[float]]:
        return [
            get_lexicons()[fold].evidence(text.decode())[0]
            for text, fold in zip(texts, folds)
        ]

    features_col = map_texts(
        extract_features, "array<double>", "restored", F.col("fold")
    ).alias("evidence")
    rows = sorted(train_df.select("doc_id", "label", features_col).collect())
    features = _with_intercept([row.evidence for row in rows])
    labels = np.array([row.label for row in rows])
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        scores = _probabilities(features, coefficients)
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            scores * (1 - scores)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


def _with_intercept(features: Sequence[list[float]]) -> np.ndarray:
    return np.array([[1.0, *row] for row in features]).reshape(
        -1, len(_PRIOR_COEFFICIENTS)
    )


def _probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return _sigmoid((features * coefficients).sum(axis=1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
