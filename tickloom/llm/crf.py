"""A linear-chain conditional random field (CRF) for BIO tagging (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_WINDOW, _WINDOWS_PER_STEP = 48, 128
# Finite floor for a forbidden tag's -inf score, which would otherwise propagate through the cumulative sum.
_MIN_SCORE = -1_000.0


@dataclass(frozen=True)
class ChainCrf:
    """Linear-chain CRF. ``weights[f]`` holds feature f's scores for BEGIN and INSIDE; OUTSIDE always scores zero.
    ``transitions[a, b]`` is the transition score from tag a to tag b."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. The first axis of ``features`` indexes each token's features."""
        scores = np.zeros((*features.shape[1:], len(TAGS)), self.weights.dtype)
        scores[..., BEGIN:] = sum(self.weights.take(row, axis=0) for row in features)
        return scores

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for one sequence, with OUTSIDE as the start and end state.

        A BEGIN/INSIDE span is on the best path only if it outscores tagging the same tokens OUTSIDE. Prefix sums
        of each token's maximum possible gain identify the tokens that cannot be in such a span. The chain splits
        at those tokens, so Viterbi runs only on the segments between them and the result is still exact.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        gains = np.maximum(
            *(
                emissions[:, tag] + relative_transitions[:, tag].max()
                for tag in (BEGIN, INSIDE)
            )
        )
        prefix_sums = np.cumulative_sum(
            np.maximum(gains, _MIN_SCORE), include_initial=True
        )
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        is_candidate = max_span_gain + relative_transitions[BEGIN:, OUTSIDE].max() > 0
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        incoming_transitions = self.transitions.T.tolist()
        for start, end in (
            np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            tags[start:end] = _viterbi(
                emissions[start:end].tolist(), incoming_transitions
            )
        return tags

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute tag marginals and expected transition counts with the forward-backward algorithm.

        ``emissions`` has shape (position, sequence, tag).
        """
        exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for t in range(1, len(exp_emissions)):
            forward[t] *= _normalize(forward[t - 1]) @ exp_transitions
            backward[-t - 1] = (
                _normalize(backward[-t] * exp_emissions[-t]) @ exp_transitions.T
            )
        suffix_scores = (exp_emissions * backward)[1:]
        suffix_scores /= (forward[:-1] @ exp_transitions * suffix_scores).sum(
            axis=2, keepdims=True
        )
        return _normalize(forward * backward), exp_transitions * np.einsum(
            "psa,psb->ab", forward[:-1], suffix_scores, optimize=True
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _viterbi(
    emissions: list[list[float]], incoming_transitions: list[list[float]]
) -> list[int]:
    scores, backpointers = [0.0, -np.inf, -np.inf], []
    for emission in [*emissions, [0.0] * len(TAGS)]:
        path_scores = [
            [score + transition for score, transition in zip(scores, row)]
            for row in incoming_transitions
        ]
        backpointers.append(
            [candidates.index(max(candidates)) for candidates in path_scores]
        )
        scores = [
            max(candidates) + emission_score
            for candidates, emission_score in zip(path_scores, emission)
        ]
    path = [OUTSIDE]
    for backpointer in backpointers[:0:-1]:
        path.append(backpointer[path[-1]])
    return path[:0:-1]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    steps: int = 300,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood of ``tags`` with AdaGrad on random windows of
    the token stream. With no training tokens, the model tags everything as OUTSIDE."""
    crf = ChainCrf(
        np.zeros((n_features, len(TAGS) - 1)), np.zeros((len(TAGS), len(TAGS)))
    )
    sq_grad_sums = np.ones_like(crf.weights), np.ones_like(crf.transitions)
    rng = np.random.default_rng(seed)
    window_size = min(_WINDOW, len(tags))
    for _ in range(steps if window_size > 1 else 0):
        positions = np.arange(window_size)[:, None] + rng.integers(
            len(tags) - window_size + 1, size=_WINDOWS_PER_STEP
        )
        batch_features, batch_tags = features[:, positions], tags[positions]
        marginals, expected_transitions = crf.marginals(crf.emissions(batch_features))
        errors = (marginals - np.eye(len(TAGS))[batch_tags]).reshape(-1, len(TAGS))
        tag_grads = [
            np.bincount(
                batch_features.ravel(),
                np.tile(errors[:, tag], len(batch_features)),
                n_features,
            )
            for tag in (BEGIN, INSIDE)
        ]
        weight_grad = (
            np.stack(tag_grads, axis=1)
            + l2_penalty * positions.size / len(tags) * crf.weights
        )
        observed_transitions = np.bincount(
            (batch_tags[:-1] * len(TAGS) + batch_tags[1:]).ravel(),
            minlength=expected_transitions.size,
        )
        transition_grad = expected_transitions - observed_transitions.reshape(
            expected_transitions.shape
        )
        for params, grad, sq_grad_sum in zip(
            (crf.weights, crf.transitions), (weight_grad, transition_grad), sq_grad_sums
        ):
            sq_grad_sum += np.square(grad)
            params -= learning_rate * grad / np.sqrt(sq_grad_sum)
    return ChainCrf(crf.weights.astype(np.float32), crf.transitions)
