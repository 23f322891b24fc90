"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

With two labels, each forward or backward message reduces to a scalar: the log odds of label 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.training import minimize_with_adam, sigmoid

# One array element per sequence step: its feature names, whether it is joined to the previous step, and its label.
SEQUENCE_SCHEMA = (
    "features array<array<string>>, joined array<boolean>, labels array<boolean>"
)
SEQUENCE_ARROW_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "joined": pa.list_(pa.bool_()),
        "labels": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class ChainCrf:
    """CRF with feature weights for label 1 and transition scores ``transitions[joined][previous label][label]``."""

    weights: dict[str, float]
    transitions: list

    @classmethod
    def fit(
        cls, sequences: pa.Table, l2_penalty: float = 1.0, steps: int = 150
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the label sequences."""
        step_features = pc.list_flatten(sequences["features"]).combine_chunks()
        encoded_features = step_features.flatten().dictionary_encode()
        rows = pc.list_parent_indices(step_features).to_numpy()
        columns = encoded_features.indices.to_numpy().astype(np.intp)
        joined, labels = (
            np.asarray(pc.list_flatten(sequences[name])).astype(int)
            for name in ("joined", "labels")
        )
        batch = SequenceBatch(
            pc.list_value_length(sequences["labels"]).to_numpy(), joined
        )
        targets = batch.later_steps
        observed = np.bincount(
            4 * joined[targets] + 2 * labels[targets - 1] + labels[targets], minlength=8
        ).reshape(2, 2, 2)

        def compute_gradients(
            weights: np.ndarray, transitions: np.ndarray
        ) -> list[np.ndarray]:
            marginals, expected = batch.expectations(
                np.bincount(rows, weights[columns], len(labels)), transitions
            )
            weight_gradients = np.bincount(
                columns, (marginals - labels)[rows], len(weights)
            )
            return [
                weight_gradients + l2_penalty * weights,
                expected - observed + l2_penalty * transitions,
            ]

        initial_params = [
            np.zeros(len(encoded_features.dictionary)),
            np.zeros((2, 2, 2)),
        ]
        weights, transitions = minimize_with_adam(
            initial_params, compute_gradients, steps, rate=0.2
        )
        return cls(
            dict(zip(encoded_features.dictionary.to_pylist(), weights.tolist())),
            transitions.tolist(),
        )

    def decode(
        self, features: Sequence[Sequence[str]], joined: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely labels for one sequence using Viterbi decoding. Ties resolve to label 0."""
        margin, backpointers = 0.0, []
        for step, (feature_names, is_joined) in enumerate(zip(features, joined)):
            from_zero, from_one = (
                self.transitions[is_joined] if step else ((0, 0), (0, 0))
            )
            backpointers.append(
                [bool(margin + from_one[label] > from_zero[label]) for label in (0, 1)]
            )
            best_scores = [
                max(from_zero[label], margin + from_one[label]) for label in (0, 1)
            ]
            margin = (
                best_scores[1]
                - best_scores[0]
                + sum(self.weights.get(name, 0.0) for name in feature_names)
            )
        label, labels = bool(margin > 0), []
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


class SequenceBatch:
    """A batch of concatenated sequences for vectorised forward-backward inference."""

    def __init__(self, lengths: np.ndarray, joined: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        self._joined = joined
        self._by_position = [
            starts[lengths > position] + position
            for position in range(1, lengths.max(initial=0))
        ]
        self.later_steps = np.concatenate([np.zeros(0, int), *self._by_position])

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of label 1 at each step and the expected transition counts."""
        step_transitions = transitions[self._joined]
        forward = scores.astype(float)
        backward = scores.astype(float)
        for steps in self._by_position:
            messages = np.logaddexp(
                step_transitions[steps, 0],
                step_transitions[steps, 1] + forward[steps - 1, None],
            )
            forward[steps] += messages[:, 1] - messages[:, 0]
        for steps in reversed(self._by_position):
            messages = np.logaddexp(
                step_transitions[steps, :, 0],
                step_transitions[steps, :, 1] + backward[steps, None],
            )
            backward[steps - 1] += messages[:, 1] - messages[:, 0]
        targets = self.later_steps
        pairwise = step_transitions[targets]
        pairwise[:, 1, :] += forward[targets - 1, None]
        pairwise[:, :, 1] += backward[targets, None]
        pairwise = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
        pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
        expected = np.stack(
            [
                pairwise[self._joined[targets] == is_joined].sum(axis=0)
                for is_joined in (0, 1)
            ]
        )
        return sigmoid(forward + backward - scores), expected
