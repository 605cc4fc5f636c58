"""Language identification with a small byte-level convolutional network.

The network embeds a fixed-length window of bytes, applies filters of several widths, max-pools them and classifies with
a softmax. Each text is split into windows covering its full length, whose predictions are combined by weighted vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from waybill.llm.batches import (
    byte_windows,
    flatten_bytes,
    counts_to_offsets,
    make_text_udf,
)
from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"
WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
WINDOWS_PER_BATCH = 64
LEARNING_RATE = 0.02

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored as columns of one matrix, with narrower filters zero-padded to the maximum width.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork:
    """A byte-level CNN, with forward and backward passes over a matrix of windows."""

    def __init__(self, n_classes: int, rng: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = init_weights(0.5, 256, EMBEDDING_SIZE)
        self.filters = init_weights(0.2, *_FILTER_MASK.shape) * _FILTER_MASK
        self.filter_bias = init_weights(0, _FILTER_MASK.shape[1])
        self.output = init_weights(0.05, _FILTER_MASK.shape[1], n_classes)
        self.output_bias = init_weights(0, n_classes)

    def _convolved(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their concatenated embeddings and filter activations, indexed by position and window."""
        padded = np.pad(windows.T, ((0, _MAX_FILTER_WIDTH - 1), (0, 0)))
        ngrams = np.lib.stride_tricks.sliding_window_view(
            padded, _MAX_FILTER_WIDTH, axis=0
        )
        patches = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        # One small matrix product per position keeps BLAS single-threaded, so it does not compete with Spark tasks.
        return ngrams, patches, patches @ self.filters

    def _classified(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        return pooled, _softmax(pooled @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self._classified(self._convolved(batch)[2])[1] for batch in batches]
        )

    def gradients(
        self, windows: np.ndarray, classes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        ngrams, patches, activations = self._convolved(windows)
        pooled, grad_logits = self._classified(activations)
        grad_logits[np.arange(len(windows)), classes] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        # Max pooling backpropagates only to the position of each filter's maximum activation.
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedded_bytes = ngrams[max_indices].ravel().astype(np.intp)
        return {
            "embedding": np.column_stack(
                [np.bincount(embedded_bytes, column, 256) for column in grad_embedded.T]
            ),
            "filters": np.einsum("wfp,wf->pf", patches[max_indices], grad_pooled)
            * _FILTER_MASK,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def train(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam and learning rate decay. Half the windows are randomly truncated to simulate short texts."""
        first_moments, second_moments = (
            dict.fromkeys(vars(self), 0.0) for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
            length_mask = np.arange(WINDOW_BYTES) < rng.integers(
                4, 2 * WINDOW_BYTES, (WINDOWS_PER_BATCH, 1)
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                windows[batch_idx] * length_mask, classes[batch_idx]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                vars(self)[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork

    @classmethod
    def fit(
        cls, windows: pa.Array, labels: list[str], steps: int, seed: int = 0
    ) -> LanguageModel:
        """Train on binary values of at most ``WINDOW_BYTES`` bytes and their language labels."""
        rng = np.random.default_rng(seed)
        languages, classes = np.unique(np.array(labels, object), return_inverse=True)
        network = ByteNetwork(len(languages), rng)
        if labels:
            network.train(
                byte_windows(*flatten_bytes(windows), WINDOW_BYTES, WINDOW_BYTES)[0],
                classes,
                steps,
                rng,
            )
        return cls(languages.tolist(), network)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        # Column 0 is UNDETERMINED, which argmax selects only when all votes are zero.
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, counts = byte_windows(
                *flatten_bytes(texts),
                WINDOW_BYTES,
                WINDOW_BYTES - _MAX_FILTER_WIDTH + 1,
            )
            weighted_probs = self.network.probabilities(windows) * _IS_LETTER_BYTE[
                windows
            ].sum(axis=1, keepdims=True)
            votes[:, 1:] = np.add.reduceat(
                weighted_probs, counts_to_offsets(counts)[:-1]
            )
            votes *= pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score``, its share of the votes. Windows are weighted by letter count.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data. Ties
        are broken alphabetically by language.
        """
        return make_text_udf(self.identify, "struct<lang string, score double>")(text)


def train_language_model(
    docs: DataFrame, *, max_windows: int = 60_000, steps: int = 600
) -> LanguageModel:
    """Fit a model to the rows that have a ``text`` and a ``lang``.

    Training uses a stratified sample of at most ``max_windows`` windows from anywhere in the texts. Each language gets
    an equal quota, or contributes all its windows if it has fewer. Duplicate texts are sampled as one.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    n_windows = ceil(length("text") / WINDOW_BYTES)
    window_counts_df = materialize_to_parquet(
        labelled_df.filter(n_windows > 0)
        .groupBy("lang")
        .agg(F.sum(n_windows).alias("supply"))
    )
    quota = max_windows / max(window_counts_df.count(), 1)
    window_starts_df = (
        join_lookup(labelled_df.filter(n_windows > 0), window_counts_df, ["lang"])
        .withColumn("text_hash", xxhash64("text"))
        .select(
            "*",
            explode(sequence(lit(1), length("text"), lit(WINDOW_BYTES))).alias("start"),
        )
    )
    uniform_hash = xxhash64("text_hash", "start") / 2.0**64 + 0.5
    sampled_df = window_starts_df.filter(uniform_hash * col("supply") <= quota).select(
        uniform_hash.alias("draw"),
        "lang",
        substring("text", col("start"), lit(WINDOW_BYTES)).alias("window"),
    )
    sample = sampled_df.distinct().orderBy("draw", "lang").limit(max_windows).toArrow()
    return LanguageModel.fit(
        sample["window"].combine_chunks(), sample["lang"].to_pylist(), steps
    )
