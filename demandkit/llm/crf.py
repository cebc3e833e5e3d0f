"""A linear-chain conditional random field (CRF) that tags tokens as clean or toxic.

A tag sequence's score is the sum of its toxic tokens' feature weights, plus a coupling weight for
each adjacent toxic pair. With two tags, the coupling and the start and end weights can express any
transition matrix.
"""

import functools
from collections import deque
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from demandkit.llm.workers import BoundedCache

# Log odds that a token is toxic before training.
PRIOR_LOG_ODDS = -7.0
_MAX_LOG_ODDS = 100.0


def token_features(token: str) -> tuple[str, ...]:
    """Return a bias feature, the prefixes of length 4 to 8 and the full word.

    The token is first lowercased and given a trailing space as an end-of-word marker.
    """
    word = token.lower() + " "
    return "", word[:4], word[:5], word[:6], word[:7], word[:8], word


class Tagger:
    """A fitted CRF tagger."""

    def __init__(self, weights: dict[str, float], first=0.0, last=0.0, coupling=0.0):
        self.weights = weights
        self.first = first
        self.last = last
        self.coupling = coupling
        self._known_tokens = BoundedCache(
            functools.partial(_token_weight, weights), limit=600_000
        )

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[str]],
        tags: Sequence[Sequence[bool]],
        l2: float = 0.3,
    ) -> "Tagger":
        """Maximise the log-likelihood of `tags` minus the penalty `l2 * ||weights||^2 / 2`."""
        feature_ids: dict[str, int] = {}
        tokens = chain.from_iterable(sequences)
        feature_names = map(token_features, tokens)
        features = [
            [feature_ids.setdefault(name, len(feature_ids)) for name in names]
            for names in feature_names
        ]
        if not features:
            return cls({})
        features, is_toxic = np.array(features), np.fromiter(
            chain.from_iterable(tags), bool
        )
        is_first, is_last = _boundary_masks(sequences)
        n_toxic_pairs = np.count_nonzero(is_toxic[1:] & is_toxic[:-1] & ~is_first[1:])

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            first, last, coupling = params[-3:]
            scores = (
                PRIOR_LOG_ODDS
                + params[features].sum(1)
                + first * is_first
                + last * is_last
            )
            marginals, expected_pairs, log_partition = forward_backward(
                scores, is_first, coupling
            )
            loss = log_partition - scores[is_toxic].sum() - coupling * n_toxic_pairs
            residuals = marginals - is_toxic
            feature_grad = np.bincount(
                features.ravel(), residuals.repeat(features.shape[1])
            )
            transition_grad = [
                residuals[is_first].sum(),
                residuals[is_last].sum(),
                expected_pairs - n_toxic_pairs,
            ]
            return (
                loss + l2 * (params @ params) / 2,
                np.append(feature_grad, transition_grad) + l2 * params,
            )

        feature_counts = np.append(np.bincount(features.ravel()), [len(sequences)] * 3)
        params = minimise_lbfgs(
            loss_and_grad, scale=1 / np.sqrt(1 + feature_counts)
        ).tolist()
        return cls(dict(zip(feature_ids, params)), *params[-3:])

    def marginals(self, sequences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return each token's probability of being toxic given its sequence, as a flat array."""
        tokens = chain.from_iterable(sequences)
        weights = np.fromiter(map(self._known_tokens.__getitem__, tokens), float)
        is_first, is_last = _boundary_masks(sequences)
        scores = PRIOR_LOG_ODDS + weights + self.first * is_first + self.last * is_last
        return forward_backward(scores, is_first, self.coupling)[0]


def _token_weight(weights: dict[str, float], token: str) -> float:
    return sum(filter(None, map(weights.get, token_features(token))))


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Run the forward-backward algorithm over concatenated sequences.

    Returns the marginals, the expected number of toxic pairs and the log partition function.
    """
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    potentials = np.where(
        is_first[1:], 1.0, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    forward = _forward_pass(odds, potentials)
    backward = _forward_pass(odds[::-1], potentials[::-1])[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = potentials * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        marginal_odds / (1 + marginal_odds),
        pair_marginals[~is_first[1:]].sum(),
        np.log1p(forward).sum(),
    )


def _forward_pass(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Return each token's odds given the tokens up to and including it.

    Uses a vectorised fixed-point iteration: update all tokens at once, then only those whose
    predecessor changed. Changes decay geometrically along a sequence, so a few passes converge to
    the exact result.
    """
    result = odds.copy()
    changed = np.arange(len(potentials))
    while len(changed):
        prev_odds, next_idx = result[changed], changed + 1
        updated = odds[next_idx] * (
            (1 + potentials[changed] * prev_odds) / (1 + prev_odds)
        )
        changed = next_idx[
            (np.abs(updated - result[next_idx]) > 1e-13 * updated)
            & (next_idx < len(potentials))
        ]
        result[next_idx] = updated
    return result


def _boundary_masks(sequences: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *map(len, sequences)])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary[:-1], is_boundary[1:]


def minimise_lbfgs(
    loss_and_grad: Callable, scale: np.ndarray, max_steps: int = 150
) -> np.ndarray:
    """Run L-BFGS from zero, using `scale` as the initial diagonal inverse Hessian estimate."""
    params = np.zeros(len(scale))
    history = deque(maxlen=10)
    loss, grad = loss_and_grad(params)
    gamma = 1 / max(np.abs(scale * grad).max(), 1)
    for _ in range(max_steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = gamma * scale * direction
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := loss_and_grad(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        params = params + direction
        grad_diff = trial[1] - grad
        improvement = loss - trial[0]
        loss, grad = trial
        if improvement <= 1e-4 * max(loss, 1.0):
            break
        history.append((direction, grad_diff))
        gamma = direction @ grad_diff / (grad_diff @ (scale * grad_diff))
    return params
