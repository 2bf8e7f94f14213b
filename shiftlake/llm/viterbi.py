"""Batched Viterbi decoding with a constant penalty for every state change.

One step per word would make a single long text a hundred times slower than its share of a batch.
Instead, sequences are split into chunks that are decoded in lockstep from guessed initial values,
and a chunk is recomputed whenever its neighbour produces a different boundary value. This converges
to exactly the sequential result, usually in two passes, because a state that trails the best one by
more than the penalty no longer depends on its history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shiftlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


def find_best_paths(
    scores: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    chunk_size: int = 1024,
) -> np.ndarray:
    """Return the state of each element on the best path through its sequence.

    The emission score of element i is ``scores[codes[i], state]``. Ties prefer staying in the same
    state, then the lowest state index.
    """
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    seq_ids = offsets_to_parent_indices(sizes_to_offsets(chunk_counts))
    starts = offsets[seq_ids] + chunk_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sizes = np.minimum(chunk_size, offsets[seq_ids + 1] - starts)
    path, best_prev_states = np.empty((2, len(codes)), np.int64)
    switched = np.empty((len(codes), scores.shape[1]), bool)

    def get_step_indices(chunks: np.ndarray) -> list[np.ndarray]:
        """Return element indices per step. Chunks are longest first, so active ones are a prefix."""
        active_counts = np.searchsorted(-sizes[chunks], -np.arange(sizes[chunks[0]]))
        return [
            starts[chunks[:count]] + step for step, count in enumerate(active_counts)
        ]

    def run_forward_pass(chunks: np.ndarray, path_scores: np.ndarray) -> None:
        for indices in get_step_indices(chunks):
            active_scores = path_scores[: len(indices)]
            best_prev_states[indices] = best_states = active_scores.argmax(axis=1)
            active_scores -= active_scores[np.arange(len(indices)), best_states][
                :, None
            ]
            switched[indices] = active_scores < -penalty
            np.maximum(active_scores, -penalty, out=active_scores)
            active_scores += scores[codes[indices]]

    def backtrack(chunks: np.ndarray, states: np.ndarray) -> None:
        for indices in reversed(get_step_indices(chunks)):
            path[indices] = active_states = states[: len(indices)]
            np.copyto(
                active_states,
                best_prev_states[indices],
                where=switched[indices, active_states],
            )

    def run_until_converged(
        pass_fn: Callable, inputs: np.ndarray, direction: int
    ) -> np.ndarray:
        """Rerun chunks until each one's input equals its neighbour's output; return the outputs."""
        outputs = inputs.copy()
        stale = np.arange(len(sizes))
        padded_seq_ids = np.append(seq_ids, -1)
        while len(stale):
            stale = stale[np.argsort(-sizes[stale], kind="stable")]
            pass_fn(stale, updated := inputs[stale])
            outputs[stale] = updated
            upstream = stale[padded_seq_ids[stale + direction] == padded_seq_ids[stale]]
            changed = np.nonzero(inputs[upstream + direction] != outputs[upstream])[0]
            inputs[upstream + direction] = outputs[upstream]
            stale = np.unique(upstream[changed]) + direction
        return outputs

    path_scores = run_until_converged(
        run_forward_pass, np.zeros((len(sizes), scores.shape[1])), 1
    )
    run_until_converged(backtrack, path_scores.argmax(axis=1), -1)
    return path
