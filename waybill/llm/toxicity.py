"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window of a text is
compressed with both, and counts as a *hit* if the toxic dictionary saves at least a calibrated number of bytes.
Logistic regression maps a text's hit count and length to a probability.

Toxic documents are mostly ordinary prose, so dictionaries of each class's most frequent segments would be nearly
identical. They are trained discriminatively instead. The toxic dictionary holds the segments that distinguish toxic
documents, and the ordinary one holds their substrings that also occur in ordinary text, so chance matches cancel out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from waybill.llm.batches import (
    byte_windows,
    unflatten_bytes,
    flatten_bytes,
    counts_to_offsets,
    iter_slices,
    make_text_udf,
)
from waybill.sources.scratch import materialize_to_parquet

# Below 64 bytes Zstandard does not entropy-code literals, so compressed length reflects only dictionary matches.
WINDOW_BYTES = 60
MIN_MATCH, MAX_SEGMENT = 4, 12
# Zero padding after each window prevents Zstandard from falling back to an uncompressed block.
TAIL_BYTES = 32
MAX_SEGMENTS = 4096
# Thresholds for a toxic segment: log-likelihood ratio against chance, and toxic-to-ordinary per-document rate ratio.
MIN_EVIDENCE, MIN_RATE_RATIO = 8.0, 25.0
# Occurrences within a document are not independent, so a segment with too low a document frequency
# must reach this stricter log-likelihood ratio on its word counts.
MIN_WORD_USAGE_EVIDENCE = 2 * MIN_EVIDENCE
CALIBRATION_FOLDS = 3
MIN_GAIN_CANDIDATES = range(1, 7)

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Replace punctuation with spaces and title-case each word, so that prefixes do not match inside other words."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, pc.utf8_title(texts), space, empty)
    )
    return unflatten_bytes(_PUNCTUATION_TO_SPACE[data], offsets)


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH,
        window_log=20,
        hash_log=14,
        chain_log=14,
        search_log=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    width = windows.shape[1]
    extents = np.column_stack(
        [np.arange(len(windows)) * width, np.full(len(windows), width)]
    ).astype(np.uint64)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.tobytes(), extents.tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, len(windows))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two raw-content Zstandard dictionaries of equal size."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(
        cls, toxic: Iterable[bytes], ordinary: Iterable[bytes]
    ) -> CompressionDictionaries:
        """Build both dictionaries from their segments.

        Padding keeps all match offsets in the same power-of-two range, so every match costs the same number of bits.
        """
        contents = [b"\1".join(segments) for segments in (toxic, ordinary)]
        distance = 1 << (max(map(len, contents)) + 2 * WINDOW_BYTES).bit_length()
        return cls(
            *(
                content.ljust(max(map(len, contents)) + distance, b"\1")
                for content in contents
            )
        )

    def gains(self, normalized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the toxic dictionary per window, and the window count per text."""
        gains, counts = [], []
        for batch_slice in iter_slices(normalized):
            windows, n_windows = byte_windows(
                *flatten_bytes(normalized[batch_slice]),
                WINDOW_BYTES,
                WINDOW_BYTES - MAX_SEGMENT,
            )
            windows = np.pad(windows, ((0, 0), (0, TAIL_BYTES)))
            gains.append(
                _compressed_lengths(windows, self.ordinary)
                - _compressed_lengths(windows, self.toxic)
            )
            counts.append(n_windows)
        return np.concatenate(gains), np.concatenate(counts)


def _log_likelihood_ratio(n_toxic, n_ordinary, base_rate: float):
    """Return the log-likelihood ratio of the counts against ``base_rate``, or zero if the toxic rate is no higher."""
    rate = n_toxic / np.maximum(n_toxic + n_ordinary, 1e-9)
    llr = n_toxic * np.log((rate + 1e-9) / base_rate) + n_ordinary * np.log(
        (1 - rate + 1e-9) / (1 - base_rate)
    )
    return llr * (rate > base_rate)


def _deduplicate_by_minhash(
    word_ids: np.ndarray, offsets: np.ndarray, shingle_size: int = 6, n_hashes: int = 4
) -> np.ndarray:
    """Return a mask of the documents that share no MinHash value with an earlier document.

    Near-duplicates would otherwise inflate the document frequency of rare words.
    """
    rng = np.random.default_rng(0)
    keep_mask = np.ones(len(offsets) - 1, bool)
    for _ in range(n_hashes):
        hash_tables = rng.integers(1 << 62, size=(shingle_size, word_ids.max() + 1))
        shingle_hashes = reduce(
            np.bitwise_xor,
            (
                table[np.roll(word_ids, -shift)]
                for shift, table in enumerate(hash_tables)
            ),
        )
        _, first_indices = np.unique(
            np.minimum.reduceat(shingle_hashes, offsets[:-1]), return_index=True
        )
        keep_mask &= np.bincount(first_indices, minlength=len(keep_mask)) > 0
    return keep_mask


class _InvertedIndex:
    """Index from words to labelled documents. The vocabulary is sorted, so words sharing a prefix are contiguous."""

    def __init__(self, normalized: pa.Array, toxic: np.ndarray):
        words = pc.split_pattern(normalized, b" ")
        encoded = words.flatten().dictionary_encode()
        self.original = _deduplicate_by_minhash(
            encoded.indices.to_numpy(), words.offsets.to_numpy()
        )
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        postings = np.sort(
            np.argsort(order)[encoded.indices.to_numpy()] * len(toxic)
            + words.value_parent_indices()
        )
        self.word, self.document = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], len(toxic)
        )
        self.first_use = np.searchsorted(self.word, np.arange(len(order) + 1))
        self.words = encoded.dictionary.take(order)
        self.toxic = toxic

    def _beginnings(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Yield batches of word prefixes: their bytes, vocabulary start and stop indices, and suffixes to append.

        A prefix that is itself a word is also yielded for longer words only, since it may be harmless on its own.
        """
        word_bytes, _ = byte_windows(
            *flatten_bytes(pc.binary_slice(self.words, 0, MAX_SEGMENT - 1)),
            MAX_SEGMENT - 1,
            1,
        )
        common_prefix_lengths = np.append(
            0,
            np.cumprod(word_bytes[1:] == word_bytes[:-1], axis=1, dtype=np.uint8).sum(
                axis=1
            ),
        )
        letters = [
            bytes([byte])
            for byte in np.flatnonzero(np.bincount(word_bytes[:, MIN_MATCH]))
            if byte
        ]
        for length in range(MIN_MATCH, MAX_SEGMENT - 1):
            bounds = np.append(
                np.flatnonzero(common_prefix_lengths < length), len(word_bytes)
            )
            starts, stops = (
                side[word_bytes[bounds[:-1], length - 2] > 0]
                for side in (bounds[:-1], bounds[1:])
            )
            yield word_bytes[starts, :length], starts, stops, [b""]
            is_word = word_bytes[starts, length] == 0
            yield word_bytes[starts[is_word], :length], starts[is_word] + 1, stops[
                is_word
            ], letters

    def toxic_segments(self, train_mask: np.ndarray) -> list[bytes]:
        """Return the word prefixes that distinguish toxic documents, highest score first. None extends another."""
        class_masks = [
            self.original & train_mask & (self.toxic == label)
            for label in (True, False)
        ]
        if not all(map(np.any, class_masks)):
            return []
        cumulative_counts = [
            counts_to_offsets(mask[self.document])[self.first_use]
            for mask in class_masks
        ]
        base_rate = class_masks[0].sum() / np.sum(class_masks)
        candidates = []
        for prefixes, starts, stops, suffixes in self._beginnings():
            # Count every distinct matching word in a document: toxic text tends to reuse a stem, chance matches do not.
            n_toxic, n_ordinary = (
                counts[stops] - counts[starts] for counts in cumulative_counts
            )
            meets_rate_ratio = n_toxic / base_rate >= MIN_RATE_RATIO * n_ordinary / (
                1 - base_rate
            )
            word_llr = _log_likelihood_ratio(n_toxic, n_ordinary, base_rate)
            for i in np.flatnonzero(meets_rate_ratio & (word_llr >= MIN_EVIDENCE)):
                doc_indices = np.unique(
                    self.document[self.first_use[starts[i]] : self.first_use[stops[i]]]
                )
                doc_llr = _log_likelihood_ratio(
                    *(mask[doc_indices].sum() for mask in class_masks), base_rate
                )
                if doc_llr >= MIN_EVIDENCE or word_llr[i] >= MIN_WORD_USAGE_EVIDENCE:
                    candidates.append(
                        (
                            doc_llr,
                            b" " + prefixes[i].tobytes().replace(b"\0", b" "),
                            suffixes,
                        )
                    )
        selected = {}
        for _, prefix, suffixes in sorted(
            candidates, key=lambda candidate: (-candidate[0], -len(candidate[1]))
        ):
            if not any(prefix in other or other in prefix for other in selected):
                selected[prefix] = suffixes
        return [
            prefix + suffix
            for prefix, suffixes in selected.items()
            for suffix in suffixes
        ][:MAX_SEGMENTS]

    def ordinary_segments(
        self, train_mask: np.ndarray, toxic_segments: list[bytes]
    ) -> list[bytes]:
        """Return the longest proper substrings of ``toxic_segments`` that also occur in ordinary words."""
        is_ordinary_word = (
            np.bincount(
                self.word[(train_mask & ~self.toxic)[self.document]],
                minlength=len(self.words),
            )
            > 0
        )
        occurs_in_ordinary = cache(
            b" ".join(
                [b"", *self.words.filter(is_ordinary_word).to_pylist(), b""]
            ).__contains__
        )
        substrings = set()
        for segment in toxic_segments:
            match_end = 0
            for start in range(len(segment) - MIN_MATCH + 1):
                stops = range(
                    max(match_end + 1, start + MIN_MATCH), len(segment) + (start > 0)
                )
                if matches := list(
                    takewhile(
                        occurs_in_ordinary, (segment[start:stop] for stop in stops)
                    )
                ):
                    substrings.add(matches[-1])
                    match_end = start + len(matches[-1])
        return sorted(substrings)

    def train_dictionaries(self, train_mask: np.ndarray) -> CompressionDictionaries:
        segments = self.toxic_segments(train_mask)
        return CompressionDictionaries.of(
            segments, self.ordinary_segments(train_mask, segments)
        )


def _build_features(
    gains: np.ndarray, n_windows: np.ndarray, min_gain: int
) -> np.ndarray:
    hits = np.add.reduceat(
        gains >= min_gain, counts_to_offsets(n_windows)[:-1], dtype=np.int64
    )
    return np.column_stack(
        [np.ones(len(hits)), hits > 0, np.log1p(hits), (hits > 0) * np.log(n_windows)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: np.ndarray, toxic: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression using Newton steps clipped to unit norm, and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - toxic) + l2_penalty * weights
        )
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            return (
                np.logaddexp(0, np.where(toxic, -1, 1) * (features @ weights)).sum(),
                weights,
            )
    raise ArithmeticError("The calibration of toxicity scores did not converge")


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    min_gain: int
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray, base_rate: float) -> ToxicityModel:
        """Train on labelled texts. ``base_rate`` is the fraction of toxic documents in the target corpus.

        The gain threshold and the logistic regression are calibrated on out-of-fold gains.
        """
        prior = np.log(base_rate / (1 - base_rate))
        if toxic.all() or not toxic.any():
            return cls(
                CompressionDictionaries.of([], []), 1, np.array([prior, 0, 0, 0])
            )
        normalized = _normalize_texts(texts)
        folds = np.arange(len(toxic)) % CALIBRATION_FOLDS
        index = _InvertedIndex(normalized, toxic)
        out_of_fold = [
            index.train_dictionaries(folds != k).gains(normalized.filter(folds == k))
            for k in np.unique(folds)
        ]
        gains, n_windows = map(np.concatenate, zip(*out_of_fold))
        labels_by_fold = toxic[np.argsort(folds, kind="stable")]
        fits = {
            gain: _fit_logistic(_build_features(gains, n_windows, gain), labels_by_fold)
            for gain in MIN_GAIN_CANDIDATES
        }
        min_gain = min(fits, key=lambda gain: fits[gain][0])
        weights = fits[min_gain][1]
        weights[0] += prior - np.log(toxic.sum() / (~toxic).sum())
        return cls(index.train_dictionaries(np.ones_like(toxic)), min_gain, weights)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = _build_features(
            *self.dictionaries.gains(_normalize_texts(texts)), self.min_gain
        )
        return pa.array(_sigmoid(features @ self.weights))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored as having no hits."""
        return make_text_udf(self.probabilities, "double")(text)


def _sample_within_byte_limit(labelled: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to ``max_bytes`` of distinct texts per class from a bounded sample.

    The running total shuffles only hashes and sizes, so the texts themselves never land in a single task.
    """
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    hashed = materialize_to_parquet(
        deduplicated.withColumns(
            {"draw": xxhash64("text"), "size": octet_length("text")}
        )
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    within_limit = hashed.select("draw", cumulative_bytes.alias("so_far")).filter(
        col("so_far") <= max_bytes
    )
    sample = hashed.join(broadcast(within_limit), "draw", "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in ("toxic", "draw", "text")])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model to the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a sample of distinct, untruncated texts, capped at ``max_documents`` and ``max_bytes`` per class.
    Texts larger than 1% of ``max_bytes`` are skipped, as are null ids, texts and labels. A document with conflicting
    labels is treated as toxic, and an id with several texts uses the first in code point order. If either class is
    missing, the model predicts the smoothed fraction of toxic labels for every text.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    class_counts = {True: 0, False: 0} | dict(
        doc_labels.groupBy("toxic").count().collect()
    )
    toxic, ordinary = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").filter(
        octet_length("text") <= max_bytes // 100
    )
    labelled = texts.join(broadcast(toxic.union(ordinary)), "doc_id")
    sample = _sample_within_byte_limit(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), max_bytes
    )
    base_rate = (class_counts[True] + 0.1) / (
        class_counts[True] + class_counts[False] + 1
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(bool),
        base_rate,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Each row is scored independently on its text."""
    return docs.filter(model.score("text") < threshold)
