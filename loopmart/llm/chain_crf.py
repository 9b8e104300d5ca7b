"""A linear-chain conditional random field (CRF) over tokens with categorical features.

Sequences are concatenated, with ``offsets`` marking their boundaries. ``features`` has one row per
feature type and one column per token, and holds row indices into the weight matrix. Every sequence
starts with a transition from tag 0.
"""

from dataclasses import dataclass

import numpy as np

from loopmart.llm.batches import lengths_to_offsets, concat_ranges

_BATCH_SIZE = 100
_LEARNING_RATE = 0.5
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with a weight per (feature, tag) pair and a transition score per pair of tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores with one row per token and one column per tag."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        Each token has a score matrix indexed by (previous tag, current tag). The Viterbi recursion
        is the product of these matrices in the (max, +) semiring, which is associative. Adjacent
        matrices are therefore merged in a vectorized tree reduction, and the best path is
        recovered by backtracking down the tree.
        """
        n_tokens = features.shape[1]
        if n_tokens == 0:
            return np.zeros(0, int)
        emissions = np.ascontiguousarray(self.emissions(features).T)
        scores = self.transitions[:, :, None] + emissions
        starts = offsets[offsets < n_tokens]
        scores[:, :, starts] = scores[0][:, starts]
        levels = []
        while (width := scores.shape[2]) > 1:
            # Only relative scores matter, so subtract the maximum for numerical stability.
            scores -= scores.max(axis=(0, 1))
            left = scores[:, :, : width - 1 : 2].copy()
            right = scores[:, :, 1::2].copy()
            merged = left[:, 0, None] + right[0]
            for mid_tag in range(1, len(scores)):
                np.maximum(merged, left[:, mid_tag, None] + right[mid_tag], out=merged)
            levels.append((left, right))
            scores = np.concatenate([merged, scores[:, :, width - width % 2 :]], axis=2)

        boundary_tags = np.array([0, scores[0, :, 0].argmax()])
        for left, right in reversed(levels):
            pairs = np.arange(left.shape[2])
            mid_scores = (
                left[boundary_tags[pairs], :, pairs]
                + right[:, boundary_tags[pairs + 1], pairs].T
            )
            boundary_tags = np.insert(
                boundary_tags, pairs + 1, mid_scores.argmax(axis=1)
            )
        return boundary_tags[1:]

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient for ``tags`` using the forward-backward algorithm."""
        lengths = np.diff(offsets)
        n_tags = len(self.transitions)
        token_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        emissions = self.emissions(features)
        potentials = np.tile(np.eye(n_tags), (*token_mask.shape, 1, 1))
        potentials[token_mask] = np.exp(
            self.transitions + (emissions - emissions.max(1)[:, None])[:, None]
        )

        forward, backward = np.ones((2, len(lengths), token_mask.shape[1] + 1, n_tags))
        forward[:, 0, 1:] = 0
        for pos in range(token_mask.shape[1]):
            alpha = np.einsum("si,sij->sj", forward[:, pos], potentials[:, pos])
            beta = np.einsum(
                "sij,sj->si", potentials[:, -1 - pos], backward[:, -1 - pos]
            )
            forward[:, pos + 1] = alpha / alpha.sum(axis=1)[:, None]
            backward[:, -2 - pos] = beta / beta.sum(axis=1)[:, None]
        marginals = (forward[:, :-1, :, None] * potentials * backward[:, 1:, None, :])[
            token_mask
        ]

        prev_tags = np.append(0, tags)
        prev_tags[offsets] = 0
        residuals = -marginals / marginals.sum(axis=(1, 2), keepdims=True)
        residuals[np.arange(len(tags)), prev_tags[:-1], tags] += 1
        weight_grads = [
            np.bincount(
                features.ravel(),
                np.tile(tag_residuals, len(features)),
                len(self.weights),
            )
            for tag_residuals in residuals.sum(axis=1).T
        ]
        return np.column_stack(weight_grads), residuals.sum(axis=0)


def fit_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_tags: int,
    epochs: int = 8,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with mini-batch AdaGrad."""
    model = ChainCrf(np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags)))
    params = (model.weights, model.transitions)
    grad_sq_sums = [np.ones_like(param) for param in params]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    n_batches = max(1, len(lengths) // _BATCH_SIZE)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(lengths)), n_batches):
            token_idx = concat_ranges(offsets[batch], lengths[batch])
            grads = model.gradient(
                features[:, token_idx],
                tags[token_idx],
                lengths_to_offsets(lengths[batch]),
            )
            for param, grad, grad_sq_sum in zip(params, grads, grad_sq_sums):
                grad = grad - _REGULARIZATION / n_batches * param
                grad_sq_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return ChainCrf(*(param.astype(np.float32) for param in params))
