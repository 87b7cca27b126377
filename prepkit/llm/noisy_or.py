"""Noisy-OR multiple-instance learning over sentences (Viola, Platt and Zhang, 2005).

A sentence is positive with probability ``p = sigmoid(bias + sum of its feature weights)``, and a
document is positive if any of its sentences is: ``1 - prod(1 - p)``. In log space the product is a
sum of hazards ``softplus(logit)``, which is numerically stable for any number of sentences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prepkit.llm.buffers import (
    flatten_bytes,
    hash_spans,
    offsets_to_row_indices,
    ranges,
    find_true_runs,
)

# A word's features are the word itself and each stem obtained by stripping a short suffix.
MIN_STEM_BYTES = 4
MAX_SUFFIX_BYTES = 5
BIAS_RANGE = (-14.0, 0.0)
TRAINING_STEPS = 300
LEARNING_RATE = 0.2

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_ENDS_SENTENCE = np.array([chr(byte) in ".!?\n" for byte in range(256)])
# UTF-8 lead byte and byte length of Latin-1 symbols, and of punctuation and symbols from U+2000 on.
_UTF8_SYMBOL_PREFIXES = ((0xC2, 2), (0xE2, 3))
_PREFILTER_SHIFT = 46


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and hashed feature occurrences for a batch of lowercased texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    document: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts on ``. ! ?`` and newlines. A sentence spans its first word to its last."""
        data, text_bounds = flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = _IS_WORD_BYTE[data]
        for lead_byte, num_bytes in _UTF8_SYMBOL_PREFIXES:
            is_word_byte[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
            ] = False
        word_starts, word_ends = find_true_runs(is_word_byte, text_bounds)
        sentence_breaks = np.concatenate(
            [np.flatnonzero(_ENDS_SENTENCE[data]), text_bounds]
        )
        sentence_offsets = np.unique(np.searchsorted(word_starts, sentence_breaks))
        sentence_ids = offsets_to_row_indices(sentence_offsets)

        stem_counts = np.clip(
            word_ends - word_starts - MIN_STEM_BYTES, 0, MAX_SUFFIX_BYTES
        )
        stem_ends = np.repeat(word_ends, stem_counts) - ranges(1, stem_counts)
        stem_hashes = ~hash_spans(data, np.repeat(word_starts, stem_counts), stem_ends)
        features = hash_spans(data, word_starts, word_ends), stem_hashes
        feature_sentences = sentence_ids, np.repeat(sentence_ids, stem_counts)
        starts = word_starts[sentence_offsets[:-1]]
        ends = word_ends[sentence_offsets[1:] - 1]
        doc_indices = np.searchsorted(text_bounds, starts, "right") - 1
        hashes = np.concatenate(features).view(np.int64)
        return cls(
            data,
            text_bounds,
            doc_indices,
            starts,
            ends,
            hashes,
            np.concatenate(feature_sentences),
        )

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs found in a sorted ``vocabulary``."""
        prefilter = np.zeros(1 << (64 - _PREFILTER_SHIFT), bool)
        prefilter[vocabulary >> _PREFILTER_SHIFT] = True
        candidates = np.flatnonzero(prefilter[self.features >> _PREFILTER_SHIFT])
        vocab_size = max(len(vocabulary), 1)
        vocab_indices = (
            np.searchsorted(vocabulary, self.features[candidates]) % vocab_size
        )
        in_vocab = vocabulary[vocab_indices] == self.features[candidates]
        flat_indices = self.feature_sentence[candidates] * vocab_size + vocab_indices
        return np.divmod(np.unique(flat_indices[in_vocab]), vocab_size)


@dataclass(frozen=True)
class Bags:
    """Training documents as bags of instances, each instance representing ``copies`` sentences.

    ``label`` and ``weight`` are per document; ``bag`` and ``copies`` are per instance. Features are
    stored in sparse coordinate format: instance ``instance[i]`` has feature ``feature[i]``.
    """

    label: np.ndarray
    weight: np.ndarray
    bag: np.ndarray
    copies: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the negative log-likelihood gradient for each weight, followed by the bias."""
        logits = bias + np.bincount(self.instance, weights[self.feature], len(self.bag))
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.bincount(
            self.bag, self.copies * hazards, len(self.label)
        ).clip(1e-12, 50)
        grad_hazards = self.weight * np.where(self.label, -1 / np.expm1(bag_hazards), 1)
        grad_logits = grad_hazards[self.bag] * self.copies * -np.expm1(-hazards)
        grad_weights = np.bincount(
            self.feature, grad_logits[self.instance], len(weights)
        )
        return np.append(grad_weights, grad_logits.sum())


def fit_noisy_or(bags: Bags, l1_penalty: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the model and return sparse, non-negative feature weights and the bias.

    A first pass with the per-feature ``l1_penalty`` selects the features needed to explain the
    positive documents. These are then refitted without regularization, so that any one of them is
    enough to classify a sentence as positive.
    """
    initial_params = np.append(np.zeros_like(l1_penalty), np.mean(BIAS_RANGE))
    sparse_params = _run_adam(
        bags, initial_params, l1_penalty, np.full_like(l1_penalty, np.inf)
    )
    refit_params = _run_adam(
        bags,
        sparse_params,
        np.zeros_like(l1_penalty),
        np.where(sparse_params[:-1] > 1, np.inf, 0),
    )
    return refit_params[:-1], float(refit_params[-1])


def _run_adam(
    bags: Bags, params: np.ndarray, l1_penalty: np.ndarray, max_weights: np.ndarray
) -> np.ndarray:
    """Optimize with Adam (Kingma and Ba, 2015), clipping weights to ``[0, max_weights]``."""
    lower = np.append(np.zeros_like(max_weights), BIAS_RANGE[0])
    upper = np.append(max_weights, BIAS_RANGE[1])
    params = params.clip(lower, upper)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, TRAINING_STEPS + 1):
        grad = bags.gradient(params[:-1], params[-1])
        grad[:-1] += l1_penalty
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        params = (params - LEARNING_RATE * direction).clip(lower, upper)
    return params
