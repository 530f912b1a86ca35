"""Compression-based toxicity scoring with two zstandard dictionaries.

One dictionary is trained on toxic text and the other on ordinary text. A window that compresses
substantially better with the toxic dictionary is a hit, and a document is scored from its hits. The
hit threshold and the mapping from hits to a probability are calibrated on labelled documents.

Even toxic documents are mostly ordinary prose, so the toxic dictionary is trained only on
discriminative windows. Each window is a single word with its surrounding spaces: in a longer
window, chance matches in neighbouring words would mask the few bytes saved on a toxic word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from starloom.llm import arrays
from starloom.llm.tasks import cache_per_worker, sliced_udf, encode_utf8
from starloom.llm.words import WordIndexer, Words, phrase_hashes

TOXIC_DICTIONARY_BYTES = 32 << 10
ORDINARY_DICTIONARY_BYTES = 96 << 10

# Candidate hit thresholds, expressed as relative compression savings.
_THRESHOLDS = np.arange(0.2, 0.75, 0.05)
# Minimum ratio of toxic to ordinary frequency for a window to be discriminative.
_MIN_ENRICHMENT = 10
# In very small samples, select windows above this fraction of the best log-likelihood ratio.
_NEAR_BEST_RATIO = 0.7
# Length of the prefix used as a stem to group related windows, such as inflections of a word.
_STEM_BYTES = 5
# Appended to every window because zstandard skips match search in the last bytes of its input.
_PADDING = b"\xff" * 24
# Approximate cost of one match. Smaller size deltas are rounding noise and are clamped to this.
_MATCH_BYTES = 4
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "min_match": 6,
    "search_log": 5,
    "hash_log": 16,
    "chain_log": 18,
}
# Shingle length in words and bottom-k MinHash signature size for deduplicating training texts.
_SIGNATURE_WORDS, _SIGNATURE_SIZE = 5, 8
# A worker clears its window cache once it exceeds this many entries (about 25 MB).
_WINDOW_CACHE_SIZE = 2_000_000
# Keeps the weights finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.01
# Fits whose log-likelihoods differ by less than this are treated as ties.
_LOSS_TOLERANCE = 1.0


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the zstandard dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    def savings(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return each window's relative size saving with the toxic vs. the ordinary dictionary."""
        space = _triple_bytes(b" ")
        padded_windows = [
            space + window + space + _PADDING
            for window in _triple_bytes(b" ".join(windows)).split()
        ]
        toxic_sizes, ordinary_sizes = (
            _compressed_size_deltas(padded_windows, content)
            for content in (self.toxic, self.ordinary)
        )
        return 1 - toxic_sizes / ordinary_sizes


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: dictionaries, hit threshold and logistic regression weights."""

    dictionaries: Dictionaries
    threshold: float
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using every window in the text.

        Null or empty text has no hits and gets the same score as any other text without hits.
        """
        contents = astuple(self.dictionaries)
        weights = self.weights
        get_hit_finder = cache_per_worker(
            SparkSession.active(), _HitFinder, *contents, self.threshold
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            windows = _Windows(texts)
            features = windows.evidence(get_hit_finder().are_hits(windows.distinct))
            return pa.array(_sigmoid((features * weights).sum(axis=1)))

        return sliced_udf(score_batch, "double", encode_utf8(text))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 2500,
    max_bytes: int = 16 << 10,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a 0 or 1 `toxic` in `labels`.

    Up to `per_class` documents per class are sampled by hash, and those larger than `max_bytes` are
    then dropped. Samples are weighted to match the overall label distribution. Other label values
    are ignored, and an ID with both labels is treated as toxic. If either class has no examples,
    the model gives every text the same score.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg((F.max("toxic") == 1).alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    ordinary_ids, toxic_ids = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (False, True)
    )
    examples_df = (
        documents.select("doc_id", encode_utf8("text").alias("text"))
        .filter(length("text") <= max_bytes)
        .join(broadcast(ordinary_ids.union(toxic_ids)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    sample = examples_df.toArrow().sort_by("doc_id")
    sample = sample.filter(_first_occurrence_mask(sample["text"].to_pylist()))
    toxic = sample["toxic"].to_numpy()
    toxic_prior = (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
    if toxic.all() or not toxic.any():
        prior_log_odds = float(np.log(toxic_prior / (1 - toxic_prior)))
        return ToxicityModel(Dictionaries(b"", b""), 1.0, (prior_log_odds, 0.0, 0.0))
    return _fit(_Windows(sample["text"].combine_chunks()), toxic, toxic_prior)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter `documents` to rows whose `text` scores below `threshold`, leaving them unchanged."""
    return documents.filter(model.score("text") < threshold)


class _HitFinder:
    """Classifies windows as hits, caching results to avoid recompressing the same window."""

    def __init__(self, toxic: bytes, ordinary: bytes, threshold: float) -> None:
        self._dictionaries = Dictionaries(toxic, ordinary)
        self._threshold = threshold
        self._forget()

    def are_hits(self, distinct_windows: list[bytes]) -> np.ndarray:
        if len(self._is_hit) > _WINDOW_CACHE_SIZE:
            self._forget()
        window_ids, new_windows = self._known.add(distinct_windows)
        self._is_hit = np.append(
            self._is_hit, self._dictionaries.savings(new_windows) >= self._threshold
        )
        return self._is_hit[window_ids]

    def _forget(self) -> None:
        self._known, self._is_hit = WordIndexer(), np.empty(0, bool)


class _Windows:
    """The single-word windows of a batch of texts, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, fold_case=True)
        distinct, self.places = words.distinct()
        self.distinct: list[bytes] = arrays.to_list(distinct)
        self.bounds = words.bounds

    def evidence(self, is_hit: np.ndarray) -> np.ndarray:
        """Return each text's features: an intercept and the log-scaled hit density and count."""
        hit_counts = arrays.segment_sums(is_hit[self.places], self.bounds)
        density = hit_counts / np.maximum(np.diff(self.bounds), 1)
        return np.column_stack(
            [np.ones(len(hit_counts)), np.log1p(100 * density), np.log1p(hit_counts)]
        )

    def text_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each distinct window's document frequency in the texts selected by `text_mask`."""
        text_indices = arrays.parent_indices(self.bounds)
        pairs = np.sort((text_indices << 32 | self.places)[text_mask[text_indices]])
        window_ids = pairs[arrays.run_start_mask(pairs)] & 0xFFFFFFFF
        return np.bincount(window_ids, minlength=len(self.distinct))

    def excerpts(self, text_mask: np.ndarray, window_mask: np.ndarray) -> list[bytes]:
        """Return the selected windows of each selected text, deduplicated and space-delimited."""
        excerpts = []
        for text_index in np.flatnonzero(text_mask):
            window_ids = self.places[
                self.bounds[text_index] : self.bounds[text_index + 1]
            ]
            if selected_ids := dict.fromkeys(
                window_ids[window_mask[window_ids]].tolist()
            ):
                excerpts.append(
                    b" %b "
                    % b" ".join(self.distinct[window_id] for window_id in selected_ids)
                )
        return excerpts


def _fit(windows: _Windows, toxic: np.ndarray, toxic_prior: float) -> ToxicityModel:
    """Train the dictionaries, then select the median of the best-fitting hit thresholds."""
    is_discriminative = _select_discriminative_windows(windows, toxic)
    dictionaries = Dictionaries(
        _train_dictionary(
            windows.excerpts(toxic, is_discriminative), TOXIC_DICTIONARY_BYTES
        ),
        _train_dictionary(
            windows.excerpts(~toxic, ~is_discriminative), ORDINARY_DICTIONARY_BYTES
        ),
    )
    savings = dictionaries.savings(windows.distinct)
    sample_weights = np.where(
        toxic, toxic_prior / toxic.mean(), (1 - toxic_prior) / (~toxic).mean()
    )
    feature_matrices = (
        windows.evidence(savings >= threshold) for threshold in _THRESHOLDS
    )
    losses, weights = zip(
        *(
            _logistic_fit(features, toxic, sample_weights)
            for features in feature_matrices
        )
    )
    best_indices = np.flatnonzero(np.array(losses) <= min(losses) + _LOSS_TOLERANCE)
    median_index = best_indices[len(best_indices) // 2]
    return ToxicityModel(
        dictionaries, float(_THRESHOLDS[median_index]), weights[median_index]
    )


def _select_discriminative_windows(windows: _Windows, toxic: np.ndarray) -> np.ndarray:
    """Return a mask of windows significantly enriched in toxic texts, individually or by stem.

    The cutoff is the log-likelihood ratio that one window would reach by chance, given the number
    of windows. If the sample is too small for any to exceed it, those near the best are selected.
    """
    stems = pa.array([window[:_STEM_BYTES] for window in windows.distinct], pa.binary())
    stem_ids = stems.dictionary_encode().indices.to_numpy()
    window_counts = windows.text_counts(toxic), windows.text_counts(~toxic)
    stem_counts = (np.bincount(stem_ids, counts)[stem_ids] for counts in window_counts)
    base_rate = (window_counts[0].sum() + 1) / (
        window_counts[0].sum() + window_counts[1].sum() + 2
    )
    window_llr = _likelihood_ratios(*window_counts, base_rate)
    stem_llr = _likelihood_ratios(*stem_counts, base_rate)
    cutoff = np.log1p(len(stems))
    return (window_llr > min(cutoff, _NEAR_BEST_RATIO * window_llr.max(initial=0))) | (
        stem_llr > cutoff
    )


def _likelihood_ratios(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return log-likelihood ratios against the toxic `base_rate`, or 0 if enrichment is too low."""
    ratios = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / ((toxic_counts + ordinary_counts) * expected_rate)
        )
        for observed, expected_rate in (
            (toxic_counts, base_rate),
            (ordinary_counts, 1 - base_rate),
        )
    )
    return np.where(
        toxic_counts * (1 - base_rate) >= _MIN_ENRICHMENT * ordinary_counts * base_rate,
        ratios,
        0,
    )


def _first_occurrence_mask(texts: list[bytes]) -> np.ndarray:
    """Return a mask of texts that are not near-duplicates of earlier texts.

    Without deduplication, every word of a heavily duplicated text would appear discriminative.
    """
    seen_hashes: set[int] = set()
    is_first = np.empty(len(texts), bool)
    for index, text in enumerate(texts):
        hashes = phrase_hashes(Words(pa.array([text])).hashes(), _SIGNATURE_WORDS)
        signature = set(np.sort(hashes)[:_SIGNATURE_SIZE].tolist())
        is_first[index] = 2 * len(signature & seen_hashes) <= len(signature)
        seen_hashes |= signature
    return is_first


def _triple_bytes(text: bytes) -> bytes:
    """Repeat each byte three times so that an unmatched letter costs as much as an extra match."""
    return np.frombuffer(text, np.uint8).repeat(3).tobytes()


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a `size`-byte dictionary, or use the tripled samples directly if they already fit."""
    content = _triple_bytes(b"".join(samples))
    if len(content) <= size:
        return content
    # Split into chunks because the trainer rejects too few samples, regardless of their length.
    chunk_size = size // 16
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    return zstandard.train_dictionary(
        size, chunks, k=256, d=8, split_point=1.0
    ).as_bytes()


def _compressed_size_deltas(padded_windows: list[bytes], content: bytes) -> np.ndarray:
    """Return the bytes each window adds to a compressed frame containing only the padding."""
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    # Load as raw content so neither dictionary has entropy tables that favour it on every window.
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    sizes = np.fromiter(
        map(len, map(compress, padded_windows)), np.int64, len(padded_windows)
    )
    return np.maximum(sizes - len(compress(_PADDING)), _MATCH_BYTES)


def _logistic_fit(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with Newton's method and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - toxic))
            + _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    margins = np.where(toxic, 1, -1) * (features @ weights)
    loss = (
        sample_weights @ np.logaddexp(0, -margins)
        + _RIDGE_PENALTY * weights @ weights / 2
    )
    return float(loss), tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
