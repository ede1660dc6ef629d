"""Hidden Markov models over sequences of symbols, many sequences at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marquee.llm.texts import gather_ranges

#: Longest piece of a sequence that is walked in one go.
PIECE = 128


@dataclass
class Model:
    """Start, transition and emission probabilities of latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, background: np.ndarray) -> Model:
        """Turn summed counts into probabilities, smoothed so that none is zero.

        ``background`` is the probability of each symbol over all states.
        """
        start, move = counts[:states] + 1, counts[states:states * (states + 1)].reshape(states, states)
        move = move + 0.1 + np.eye(states)
        emit = counts[states * (states + 1):].reshape(states, -1)
        emit = emit + background * (10 + 0.001 * emit.sum(axis=1, keepdims=True))
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True),
                   emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def random(cls, states: int, background: np.ndarray, seed: int = 7) -> Model:
        """A model with slow state changes and symbol probabilities near the background."""
        emit = background * np.random.default_rng(seed).uniform(0.5, 1.5, (states, len(background)))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states),
                   emit / emit.sum(axis=1, keepdims=True))


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and sequence of the pieces of all sequences, in order."""
    count = -(-np.diff(bounds) // PIECE)
    owner = np.repeat(np.arange(len(count)), count)
    start = bounds[owner] + PIECE * gather_ranges(np.zeros(len(count), np.int64), count)
    return start, np.minimum(PIECE, bounds[owner + 1] - start), owner


@dataclass
class _Walks:
    """Pieces from the longest to the shortest, walked from all states at once.

    ``place[first[d]:first[d + 1]]`` are the pieces of sequence ``d``; ``opening`` tells its first.
    The symbols stand by step: step ``t`` of the first pieces is ``edge[t]:edge[t + 1]`` in ``at``
    (places in the input) and in ``seen`` (the chance of the symbol in each state). ``walk[a, b]``
    holds the chances to get through each piece from state ``a`` to ``b``; ``logs`` is the log10
    of what they were divided by.
    """

    opening: np.ndarray
    place: np.ndarray
    first: np.ndarray
    edge: np.ndarray
    at: np.ndarray
    seen: np.ndarray
    walk: np.ndarray
    logs: np.ndarray

    def step(self, t: int) -> np.ndarray:
        """The chance of each piece's symbol at step ``t``, by state."""
        return self.seen[:, self.edge[t]:self.edge[t + 1]]


def _walk(symbols: np.ndarray, bounds: np.ndarray, model: Model, emit: np.ndarray) -> _Walks:
    states, n = len(model.start), len(bounds) - 1
    start, length, owner = _pieces(bounds)
    order = np.argsort(-length, kind="stable")
    begin, size = start[order], length[order]
    opening = begin == bounds[owner[order]]
    alive = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), "left")
    edge = np.append(0, np.cumsum(alive)).astype(np.int64)
    at = np.repeat(np.arange(len(alive)), alive) + begin[np.arange(edge[-1]) - np.repeat(edge[:-1], alive)]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    w = _Walks(opening, place, np.searchsorted(owner, np.arange(n + 1)), edge, at, emit[:, symbols[at]],
               np.zeros((states, states, len(start)), emit.dtype), np.zeros(len(start)))
    move = model.move.astype(emit.dtype)
    for t, m in enumerate(alive):
        if t:
            step = np.matmul(move.T, w.walk[:, :, :m])
        else:
            step = np.where(opening, model.start[None, :, None], model.move[:, :, None])
        np.multiply(step, w.step(t), out=w.walk[:, :, :m], casting="same_kind")
        if t % 8 == 7:
            top = w.walk[:, :, :m].max(axis=(0, 1))
            w.walk[:, :, :m] /= top
            w.logs[:m] += np.log10(top)
    return w


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Expected uses of each start, move and emission, flattened: one Baum-Welch step.

    Sequences are walked in pieces, each with what the ones before and after it
    tell of its states. Single precision is enough for counts, since only the
    ratios of a symbol's chances matter.
    """
    states = len(model.start)
    w = _walk(symbols, bounds, model, (model.emit / model.emit.max(axis=0)).astype(np.float32))
    n, count = len(w.place), np.diff(w.first)
    before, after = np.full((states, n), 1 / states, np.float32), np.ones((states, n), np.float32)
    for j in range(int(count.max(initial=0))):
        use = w.first[:-1][count > j] + j
        piece = w.place[use]
        reached = np.einsum("sd,std->td", before[:, piece], w.walk[:, :, piece])
        more = count[count > j] > j + 1
        before[:, w.place[use[more] + 1]] = (reached / reached.sum(axis=0))[:, more]
    for j in range(int(count.max(initial=0)) - 1, 0, -1):
        use = w.first[:-1][count > j] + j
        piece = w.place[use]
        left = np.einsum("std,td->sd", w.walk[:, :, piece], after[:, piece])
        after[:, w.place[use - 1]] = left / (left * before[:, piece]).sum(axis=0)

    move = model.move.astype(np.float32)
    ahead, scale, start = np.empty_like(w.seen), [], model.start.astype(np.float32)[:, None]
    last = before
    for t in range(len(w.edge) - 1):
        low, high = w.edge[t], w.edge[t + 1]
        reached = move.T @ last[:, :high - low]
        if not t:
            reached = np.where(w.opening, start, reached)
        reached *= w.step(t)
        scale.append(reached.sum(axis=0))
        last = np.divide(reached, scale[-1], out=ahead[:, low:high])
    moves, back = np.zeros((states, states)), after
    for t in range(len(w.edge) - 2, -1, -1):
        low, high = w.edge[t], w.edge[t + 1]
        later = w.step(t) * back[:, :high - low]
        later /= scale[t]
        ahead[:, low:high] *= back[:, :high - low]
        if t:
            moves += ahead[:, w.edge[t - 1]:w.edge[t - 1] + high - low] @ later.T
            back[:, :high - low] = move @ later
        else:
            moves += before[:, ~w.opening] @ later[:, ~w.opening].T
    # What was ahead is now the chance of each state, given the whole sequence.
    ahead /= ahead.sum(axis=0)
    emitted = [np.bincount(symbols[w.at], ahead[s], model.emit.shape[1]) for s in range(states)]
    return np.concatenate([ahead[:, :n][:, w.opening].sum(axis=1), (moves * model.move).ravel(), *emitted])


def log10_likelihood(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """The exact log10 probability of each whole sequence, by the scaled forward recursion.

    Every piece is walked from all states at once, which gives a matrix; a
    sequence's matrices are then applied one after another.
    """
    n = len(bounds) - 1
    w = _walk(symbols, bounds, model, model.emit)
    total, vector = np.zeros(n), np.eye(len(model.start), 1).repeat(n, axis=1)
    for j in range(int(np.diff(w.first).max(initial=0))):
        use = np.flatnonzero(np.diff(w.first) > j)
        piece = w.place[w.first[use] + j]
        reached = np.einsum("sd,std->td", vector[:, use], w.walk[:, :, piece])
        norm = reached.sum(axis=0)
        vector[:, use] = reached / norm
        total[use] += np.log10(norm) + w.logs[piece]
    return total
