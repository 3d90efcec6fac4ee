"""A small causal self-attention model over subword ids, with its gradients, in numpy.

Each text is split into windows that overlap by half. Only the second half of a window is predicted,
so each token is scored once and has at least half a window of context. A single attention head with
a learned relative position bias adds the context to the embedding of the last token. The output is
an exactly normalised two-level hierarchical softmax: it predicts a frequency class, then a token in
that class. Within the last class, the long tail of rare tokens, probabilities depend only on
counts. Output weights are initialised to zero, which gives the corpus's unigram distribution.

Activations have shape (features, tokens), which gives numpy long inner loops.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from strandloom.llm import words

# States lie in [-1, 1] and weights are clipped, so no logit exceeds this or overflows float32.
_MAX_LOGIT = 48

# Logits are scaled by this factor because exp2 is faster than exp.
_LOG2_E = math.log2(math.e)

# (weight matrix name, affected rows, gradient values for those rows)
Gradient = tuple[str, np.ndarray | slice, np.ndarray]


class Windows(NamedTuple):
    """Per-window input tokens, second-half next-token targets (-1 for padding) and text index."""

    inputs: np.ndarray
    targets: np.ndarray
    text: np.ndarray

    def take(self, indices: np.ndarray) -> "Windows":
        return self._make(field.take(indices, axis=0) for field in self)

    def split(self, size: int) -> Iterator["Windows"]:
        for start in range(0, len(self.text), size):
            yield self._make(field[start : start + size] for field in self)


class _GroupedSoftmax:
    """A softmax for each column of ``inputs``, taken over one group of rows of ``weights``.

    Group i starts at row ``rows[i]`` and column ``columns[i]``. ``odds`` stores the exponentiated
    logits of all groups in one flat array, so only the matrix products need a call per group.
    ``totals`` holds their sums per column, and ``picks`` the flat indices of the ``targets``.
    """

    def __init__(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        targets: np.ndarray,
    ):
        heights = rows[1:] - rows[:-1]
        widths = columns[1:] - columns[:-1]
        row_offsets = widths.repeat(heights).cumsum() - columns[1:].repeat(heights)
        self.picks = row_offsets.take(targets, mode="clip") + np.arange(len(targets))
        self.odds = np.empty(heights @ widths, inputs.dtype)
        self.totals = np.empty(len(targets), inputs.dtype)
        self._states, self._groups = inputs[:-1], []
        ones, end = np.ones(len(weights), inputs.dtype), 0
        for row_slice, col_slice in zip(
            _iter_slices(rows), _iter_slices(columns), strict=True
        ):
            height = row_slice.stop - row_slice.start
            width = col_slice.stop - col_slice.start
            exp_logits = self.odds[end : (end := end + height * width)].reshape(
                height, width
            )
            np.exp2(
                np.matmul(weights[row_slice], inputs[:, col_slice], out=exp_logits),
                out=exp_logits,
            )
            ones[row_slice].dot(exp_logits, out=self.totals[col_slice])
            self._groups.append((row_slice, col_slice, exp_logits))

    def logs(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        return np.log(self.odds[self.picks]) - np.log(self.totals)

    def gradients(
        self, output: np.ndarray, mask: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the state and ``output`` weight gradients for the columns selected by ``mask``.

        Modifies ``odds`` in place, so the instance cannot be reused afterwards.
        """
        self.odds[self.picks] -= self.totals
        scale = mask / self.totals
        scaled_states = (self._states * scale).T
        output_t = output.T.copy()
        d_states = np.empty_like(self._states)
        d_output = np.empty_like(output)
        for row_slice, col_slice, errors in self._groups:
            np.matmul(output_t[:, row_slice], errors, out=d_states[:, col_slice])
            np.matmul(errors, scaled_states[col_slice], out=d_output[row_slice])
        d_states *= scale
        return d_states, d_output


@dataclass(frozen=True)
class AttentionModel:
    """A language model over tokens ranked by descending frequency, so each class is a row range.

    The ``output`` weights and the log ``prior`` hold the class rows first, then the token rows.
    """

    stride: int
    rank_of_id: np.ndarray
    class_of_rank: np.ndarray
    class_starts: np.ndarray
    prior: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        id_counts: np.ndarray,
        embedding_dim: int,
        stride: int,
        n_classes: int,
        seed: int,
    ) -> "AttentionModel":
        """Initialise a model from the corpus's ``id_counts``, whose last entry is end-of-text."""
        by_frequency = np.argsort(-id_counts, kind="stable")
        counts = id_counts[by_frequency] + 1.0
        mass = np.cumsum(counts**0.75)
        starts = words.find_run_starts(
            (n_classes * (mass - counts**0.75) / mass[-1]).astype(int)
        )
        class_bounds = np.append(starts, len(counts))
        class_of_rank = words.segment_ids(np.diff(class_bounds)).astype(np.uint16)
        class_counts = words.segment_sums(counts, class_bounds)
        prior_probs = np.append(
            class_counts / counts.sum(), counts / class_counts[class_of_rank]
        )
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), embedding_dim)),
            "query": rng.normal(0, embedding_dim**-0.5, (embedding_dim, embedding_dim)),
            "value": np.eye(embedding_dim),
            "distance": np.zeros((2 * stride, 1)),
            "output": np.zeros((len(starts) + starts[-1], embedding_dim)),
        }
        return cls(
            stride,
            np.argsort(by_frequency).astype(np.int32),
            class_of_rank,
            starts,
            np.log(prior_probs).astype(np.float32),
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> "AttentionModel":
        """Return a new model with its own copy of the given flattened weights."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(flat.astype(np.float32), ends), strict=False
        )
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in parts}
        )

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> Windows:
        """Build windows in which every id and each end-of-text token is a target exactly once.

        Texts are left-padded with the end-of-text token.
        """
        stride = self.stride
        eos_rank = self.rank_of_id[-1]
        lengths = np.diff(bounds)
        n_windows = lengths // stride + 1
        block_bounds = words.lengths_to_bounds(n_windows + 1)
        next_tokens = np.full(block_bounds[-1] * stride, -1, np.int32)
        starts = (block_bounds[:-1] + 1) * stride
        run_lengths = np.diff(
            np.column_stack([starts, starts + lengths]).ravel(), prepend=0
        )
        token_mask = (np.arange(len(run_lengths)) % 2 == 1).repeat(run_lengths)
        next_tokens[: len(token_mask)][token_mask] = self.rank_of_id.take(ids)
        next_tokens[starts + lengths] = eos_rank
        tokens = np.roll(next_tokens, 1)
        tokens[tokens < 0] = eos_rank
        indices = words.concat_ranges(block_bounds[:-1], n_windows)
        halves = tokens.reshape(-1, stride).take(
            np.column_stack([indices, indices + 1]), axis=0
        )
        targets = next_tokens.reshape(-1, stride).take(indices + 1, axis=0)
        return Windows(
            halves.reshape(-1, 2 * stride), targets, words.segment_ids(n_windows)
        )

    def log_probabilities(self, batch: Windows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for padding."""
        targets = batch.targets.ravel()
        n_classes = len(self.class_starts)
        class_softmax, token_softmax, order = self._softmaxes(
            self._attend(batch.inputs)[-1], targets
        )
        log_probs = self.prior[n_classes:].take(targets)
        log_probs[order] = token_softmax.logs()
        log_probs += class_softmax.logs()
        return (
            np.where(targets >= 0, log_probs, 0)
            .astype(float)
            .reshape(batch.targets.shape)
        )

    def gradients(self, batch: Windows) -> list[Gradient]:
        """Compute the gradients of the summed negative log-likelihood."""
        weights, stride = self.weights, self.stride
        keys, embeds, queries, exp_scores, totals, context, states = self._attend(
            batch.inputs
        )
        d_states, d_output = self._output_gradients(states, batch.targets.ravel())

        d_pre_tanh = d_states * (1 - states * states)
        d_sums = np.empty((keys.shape[2], len(totals)), keys.dtype)
        d_context = np.divide(weights["value"].T @ d_pre_tanh, totals, out=d_sums[:-1])
        d_sums[-1] = -np.einsum("ft,ft->t", d_context, context)
        d_scores = keys @ self._by_window(d_sums)
        d_scores *= exp_scores
        d_queries = self._mixed(keys[..., :-1], d_scores) * (1 - queries * queries)
        d_keys = exp_scores @ self._by_token(d_context)
        d_keys += d_scores @ self._by_token(queries)
        d_keys[:, stride:] += self._by_token(
            d_pre_tanh + weights["query"].T @ d_queries
        )

        distance = _relative_positions(stride)
        causal_mask = distance >= 0
        d_bias = np.ones(len(keys), keys.dtype) @ d_scores.reshape(len(keys), -1)
        d_distance = np.bincount(distance[causal_mask], d_bias[causal_mask.ravel()])
        return [
            ("output", slice(None), d_output),
            ("value", slice(None), d_pre_tanh @ context.T),
            ("query", slice(None), d_queries @ embeds.T),
            ("distance", slice(None), d_distance[:, None]),
            (
                "embedding",
                *_sum_by_row(batch.inputs.ravel(), d_keys.reshape(-1, len(embeds))),
            ),
        ]

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run causal attention on a batch; return the intermediates, then the hidden states."""
        weights = self.weights
        distance = _relative_positions(self.stride)
        keys = _append_ones(weights["embedding"].take(inputs, axis=0))
        embeds = (
            keys[:, self.stride :, :-1]
            .transpose(2, 0, 1)
            .reshape(keys.shape[2] - 1, -1)
        )
        queries = np.tanh(weights["query"] @ embeds)
        exp_scores = keys[..., :-1] @ self._by_window(queries * _LOG2_E)
        np.exp2(exp_scores, out=exp_scores)
        exp_scores *= np.exp(weights["distance"][distance, 0]) * (distance >= 0)
        sums = self._mixed(keys, exp_scores)
        context, totals = sums[:-1], sums[-1]
        context /= totals
        return (
            keys,
            embeds,
            queries,
            exp_scores,
            totals,
            context,
            np.tanh(embeds + weights["value"] @ context),
        )

    def _mixed(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each token, the weighted sum of the keys in its window."""
        sums = np.empty((keys.shape[2], len(keys) * self.stride), keys.dtype)
        np.matmul(keys.mT, weights, out=self._by_window(sums))
        return sums

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        return activations.reshape(len(activations), -1, self.stride).swapaxes(0, 1)

    def _by_token(self, activations: np.ndarray) -> np.ndarray:
        """Transpose using a matrix product, which is faster than a copy for so few rows."""
        identity = np.eye(len(activations), dtype=activations.dtype)
        return (activations.T @ identity).reshape(-1, self.stride, len(activations))

    def _softmaxes(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[_GroupedSoftmax, _GroupedSoftmax, np.ndarray]:
        """Return the class softmax, the within-class softmax, and the latter's target indices.

        Padding is treated as the rarest token, whose class has no within-class softmax.
        """
        output = self.weights["output"]
        n_classes = len(self.class_starts)
        # A constant bias feature of 1 adds the prior to the logits.
        weights = (
            np.concatenate([output, self.prior[: len(output), None]], axis=1) * _LOG2_E
        )
        inputs = np.empty((len(states) + 1, len(targets)), states.dtype)
        inputs[:-1], inputs[-1] = states, 1
        classes = self.class_of_rank.take(targets)
        order = classes.argsort(kind="stable")
        columns = classes.searchsorted(
            np.arange(n_classes, dtype=classes.dtype), sorter=order
        )
        order = order[: columns[-1]]
        single_group = np.array([[0, n_classes], [0, len(targets)]])
        sorted_inputs = _take_columns(inputs, order)
        tokens = targets.take(order)
        class_softmax = _GroupedSoftmax(
            weights[:n_classes], inputs, *single_group, classes
        )
        token_softmax = _GroupedSoftmax(
            weights[n_classes:], sorted_inputs, self.class_starts, columns, tokens
        )
        return class_softmax, token_softmax, order

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients with respect to the hidden states and the output weights."""
        output = self.weights["output"]
        n_classes = len(self.class_starts)
        class_softmax, token_softmax, order = self._softmaxes(states, targets)
        d_sorted_states, d_token_weights = token_softmax.gradients(
            output[n_classes:], 1
        )
        d_states, d_class_weights = class_softmax.gradients(
            output[:n_classes], targets >= 0
        )
        # Targets without a within-class softmax take their gradient from an extra column of zeros.
        zero_column = np.zeros((len(states), 1), states.dtype)
        indices = np.full(len(targets), len(order))
        indices[order] = np.arange(len(order))
        d_states += _take_columns(
            np.concatenate([d_sorted_states, zero_column], axis=1), indices
        )
        return d_states, np.concatenate([d_class_weights, d_token_weights])


class Trainer:
    """Train a copy of a model with row-wise Adagrad.

    The batch size starts small and grows, so small datasets still get many update steps and large
    ones stay cheap to train on.
    """

    def __init__(
        self,
        model: AttentionModel,
        learning_rate: float,
        max_batch_size: int,
        seed: int,
    ):
        self.model = model.with_weights(model.flat_weights())
        self._rate = learning_rate
        self._max_batch = max_batch_size
        self._batch = 16.0
        self._random = np.random.default_rng(seed)
        self._squares = {
            name: np.ones(len(x), np.float32) for name, x in model.weights.items()
        }
        self._limit = _MAX_LOGIT / model.weights["embedding"].shape[1]

    def learn(self, windows: Windows) -> None:
        """Train for one pass over the windows, in random order."""
        for indices in self._batches(self._random.permutation(len(windows.text))):
            for name, rows, gradient in self.model.gradients(windows.take(indices)):
                self._step(
                    self.model.weights[name], self._squares[name], rows, gradient
                )

    def _step(
        self,
        weights: np.ndarray,
        sum_squares: np.ndarray,
        rows: np.ndarray | slice,
        grad: np.ndarray,
    ) -> None:
        inv_dim = np.full(grad.shape[1], 1 / grad.shape[1], grad.dtype)
        sum_squares[rows] = accum = sum_squares[rows] + (grad * grad).dot(inv_dim)
        updated = grad * (-self._rate / np.sqrt(accum)).repeat(len(inv_dim)).reshape(
            grad.shape
        )
        updated += (
            weights[rows] if isinstance(rows, slice) else weights.take(rows, axis=0)
        )
        weights[rows] = updated.clip(-self._limit, self._limit, out=updated)

    def _batches(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        while len(indices):
            size, self._batch = int(self._batch), min(
                self._batch * 1.03, self._max_batch
            )
            yield indices[:size]
            indices = indices[size:]


@cache
def _relative_positions(stride: int) -> np.ndarray:
    """Return the distance from each key to each second-half query; negative for future keys."""
    return np.arange(stride, 2 * stride) - np.arange(2 * stride)[:, None]


def _append_ones(vectors: np.ndarray) -> np.ndarray:
    """Append a constant feature of 1, so a weighted sum of the keys also sums the weights."""
    augmented = np.empty((*vectors.shape[:-1], vectors.shape[-1] + 1), vectors.dtype)
    vector_dtype = f"V{vectors.shape[-1] * vectors.itemsize}"
    augmented[..., :-1].view(vector_dtype)[:], augmented[..., -1] = (
        vectors.view(vector_dtype),
        1,
    )
    return augmented


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` in ascending order and the sum of ``values`` for each."""
    rows = rows.astype(np.intp)
    seen = np.zeros(rows.max() + 1, bool)
    seen[rows] = True
    distinct = np.flatnonzero(seen)
    row_to_group = np.empty(len(seen), np.intp)
    row_to_group[distinct] = np.arange(len(distinct))
    groups = row_to_group.take(rows)
    sums = np.zeros((len(distinct), values.shape[1]), values.dtype)
    # View the values as complex numbers to add two features at a time.
    view_dtype = (
        values.dtype
        if values.shape[1] % 2
        else np.result_type(values.dtype, np.complex64)
    )
    for total, feature in zip(
        sums.view(view_dtype).T, values.view(view_dtype).T, strict=True
    ):
        np.add.at(total, groups, feature)
    return distinct, sums


def _take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select columns by indices known to be valid; bounds checking would double the run time."""
    return matrix.take(indices, axis=1, mode="clip")


def _iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(bounds.tolist()))
