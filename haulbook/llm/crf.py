"""Exact, batched forward-backward inference for linear-chain CRFs.

Arrays have one row per label and one column per position. Sequences are concatenated, and ``is_start`` marks the first
position of each. ``scores`` and ``transitions`` are log-potentials.
"""

import math

import numpy as np

# Keep every label's potential above zero so that messages cannot underflow.
_LOWEST_LOG_POTENTIAL = -30.0


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given the full sequence."""
    forward, potentials, backward = _forward_backward(scores, transitions, is_start)
    return _normalise(forward * potentials * backward)


def compute_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the log-likelihood of ``labels`` with respect to ``scores`` and ``transitions``."""
    forward, potentials, backward = _forward_backward(scores, transitions, is_start)
    observed = np.eye(len(transitions))[:, labels]
    non_starts = np.flatnonzero(~is_start)
    left = (forward * potentials)[:, non_starts - 1]
    right = (potentials * backward)[:, non_starts]
    exp_trans = np.exp(transitions)
    expected_transitions = exp_trans * (
        (left / (exp_trans.T @ left * right).sum(axis=0)) @ right.T
    )
    observed_transitions = observed[:, non_starts - 1] @ observed[:, non_starts].T
    return (
        observed - _normalise(forward * potentials * backward),
        observed_transitions - expected_transitions,
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward messages, unary potentials and backward messages for each position."""
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), _LOWEST_LOG_POTENTIAL))
    exp_trans = np.exp(transitions).astype(scores.dtype)
    is_end = np.roll(is_start, -1)
    return (
        _forward_pass(potentials, exp_trans, is_start),
        potentials,
        _forward_pass(potentials[:, ::-1], exp_trans.T, is_end[::-1])[:, ::-1],
    )


def _forward_pass(
    potentials: np.ndarray, exp_trans: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward messages into all n positions with a blocked scan, in O(sqrt(n)) vectorised steps.

    Positions are split into equal-length blocks. The blocks are first reduced in parallel to transfer matrices, which
    propagate the message between blocks; a second parallel pass then computes the messages within each block. One
    very long sequence therefore costs the same as many short ones. After a transition all entries are within a
    bounded ratio of each other, so dividing by the first prevents overflow and underflow.
    """
    num_labels, num_positions = potentials.shape
    block_size = math.isqrt(num_positions) // 2 + 1
    num_blocks = num_positions // block_size + 1
    padding = block_size * num_blocks - num_positions
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1.0)
    step_potentials = np.ascontiguousarray(
        padded.reshape(num_labels, num_blocks, block_size).transpose(2, 0, 1)
    )
    reset_blocks = [
        np.flatnonzero(row)
        for row in np.pad(is_start, (0, padding)).reshape(num_blocks, block_size).T
    ]

    def apply_transition(beliefs: np.ndarray, step: int) -> np.ndarray:
        incoming = exp_trans.T @ beliefs
        if len(reset_blocks[step]):
            incoming[..., reset_blocks[step]] = beliefs[..., reset_blocks[step]].sum(
                axis=-2, keepdims=True
            )
        return incoming

    transfers = np.repeat(
        np.eye(num_labels, dtype=exp_trans.dtype)[:, :, None], num_blocks, axis=2
    )
    for step in range(block_size):
        transfers = apply_transition(transfers, step)
        transfers *= step_potentials[step] / transfers[0, 0]

    beliefs = np.ones((num_labels, num_blocks), exp_trans.dtype)
    for block in range(1, num_blocks):
        beliefs[:, block] = _normalise(
            beliefs[:, block - 1] @ transfers[:, :, block - 1]
        )

    messages = np.empty_like(step_potentials)
    for step in range(block_size):
        messages[step] = apply_transition(beliefs, step)
        beliefs = messages[step] * step_potentials[step] / messages[step, 0]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
