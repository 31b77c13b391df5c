"""A character-level bidirectional LSTM with a CRF on top, in NumPy.

Small enough to be trained on the driver from some hundred labelled windows and
to be sent to every task. All windows of a batch have the same number of
characters; shorter texts are padded with spaces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Every ASCII character is its own input, but for digits (all one) and letters (without case); others share the last three.
_INPUTS = 131


class Tagger(NamedTuple):
    """Weights: by direction for the LSTMs, then the tag scores and the transitions between tags."""

    enter: np.ndarray  # 2 x inputs x 4 hidden
    again: np.ndarray  # 2 x hidden x 4 hidden
    out: np.ndarray  # 2 hidden + 1 x tags
    step: np.ndarray  # tags x tags


def characters(codes: np.ndarray) -> np.ndarray:
    """Input numbers of code points."""
    codes = np.where((codes >= 0x41) & (codes <= 0x5A), codes + 0x20, codes)
    codes = np.where((codes >= 0x30) & (codes <= 0x39), 0x30, codes)
    return np.where(codes < 128, codes, np.where(codes < 0x250, 128, np.where(codes < 0x2000, 129, 130))).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(inputs: np.ndarray, enter: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time, and what training needs of each step."""
    n, length = inputs.shape
    size = again.shape[0]
    h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
    states, trace = np.empty((length, n, size), np.float32), []
    for t in range(length):
        z = enter[inputs[:, t]] + h @ again
        i, f, o = (_sigmoid(z[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(z[:, 3 * size :])
        before, c = c, f * c + i * g
        last, h = h, o * np.tanh(c)
        states[t] = h
        trace.append((i, f, o, g, before, c, last))
    return states, trace


def _back(grad: np.ndarray, trace: list, inputs: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of both weight matrices from those of the hidden states."""
    gates = np.empty((len(trace), *grad[0].shape[:1], 4 * again.shape[0]), np.float32)
    dh, dc = np.zeros_like(grad[0]), np.zeros_like(grad[0])
    for t in reversed(range(len(trace))):
        i, f, o, g, before, c, _ = trace[t]
        dh = dh + grad[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        gates[t] = dz
        dh, dc = dz @ again.T, dc * f
    flat, seen = gates.reshape(-1, gates.shape[2]), (inputs.T.reshape(-1, 1) == np.arange(_INPUTS)).astype(np.float32)
    return seen.T @ flat, np.concatenate([step[6] for step in trace]).T @ flat


def _scores(model: Tagger, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Tag scores (time, window, tag), the features below them and both traces."""
    ahead, first = _run(inputs, model.enter[0], model.again[0])
    behind, second = _run(inputs[:, ::-1], model.enter[1], model.again[1])
    features = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
    return features @ model.out, features, [first, second]


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _marginals(scores: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of every tag at every place, and the expected number of each transition."""
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        ahead[t] = scores[t] + _sum_exp(ahead[t - 1][:, :, None] + step, 1)
    for t in reversed(range(len(scores) - 1)):
        behind[t] = _sum_exp(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _sum_exp(ahead[-1], 1)
    steps = np.zeros_like(step)
    for t in range(1, len(scores)):
        steps += np.exp(ahead[t - 1][:, :, None] + step + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(axis=0)
    return np.exp(ahead + behind - total[:, None]), steps


def train(inputs: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 12, passes: int = 12, seed: int = 3) -> Tagger:
    """Fit a tagger to ``tags`` of ``inputs`` (both window, character) by Adam on the CRF's likelihood."""
    rng = np.random.default_rng(seed)
    model = [
        rng.normal(0, 0.3, (2, _INPUTS, 4 * hidden)), rng.normal(0, 0.15, (2, hidden, 4 * hidden)),
        rng.normal(0, 0.1, (2 * hidden + 1, n_tags)), np.zeros((n_tags, n_tags)),
    ]
    model = [weights.astype(np.float32) for weights in model]
    mean, square = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    done = 0
    for epoch in range(passes):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), 64):
            x, y = inputs[order[at : at + 64]], tags[order[at : at + 64]]
            scores, features, traces = _scores(Tagger(*model), x)
            chances, steps = _marginals(scores, model[3])
            chances[np.arange(y.shape[1])[:, None], np.arange(len(y)), y.T] -= 1
            np.subtract.at(steps, (y[:, :-1], y[:, 1:]), 1)
            chances, steps = (chances / len(x)).astype(np.float32), steps / len(x)
            below = chances @ model[2].T
            one = _back(below[:, :, :hidden], traces[0], x, model[1][0])
            two = _back(below[::-1, :, hidden:-1], traces[1], x[:, ::-1], model[1][1])
            slopes = [
                np.stack([one[0], two[0]]), np.stack([one[1], two[1]]), np.einsum("tnf,tnk->fk", features, chances), steps,
            ]
            norm = np.sqrt(sum(float((slope**2).sum()) for slope in slopes))
            done += 1
            for weights, slope, m, s in zip(model, slopes, mean, square):
                slope = slope * min(1, 5 / (norm + 1e-9))
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                rate = 0.02 * (1 - epoch / passes)
                weights -= (rate * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.999**done)) + 1e-8)).astype(np.float32)
    return Tagger(*model)


def _states(inputs: np.ndarray, enter: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Twice the hidden states over time (time, window, unit), keeping nothing for training."""
    size = again.shape[0]
    # A sigmoid is (1 + tanh(x / 2)) / 2, so one call serves all gates; the outer halves are taken together.
    half = np.repeat(np.array([0.5, 1], np.float32), [3 * size, size])
    enter, again = enter * half, again * half / 2
    h, c = np.zeros((len(inputs), size), np.float32), np.zeros((len(inputs), size), np.float32)
    states, z, own = np.empty((inputs.shape[1], *h.shape), np.float32), np.empty((len(inputs), 4 * size), np.float32), np.empty_like(h)
    seen = np.empty_like(z)
    for t, now in enumerate(np.ascontiguousarray(inputs.T, dtype=np.int64)):
        np.matmul(h, again, out=z)
        z += np.take(enter, now, axis=0, out=seen, mode="clip")
        np.tanh(z, out=z)
        z[:, : 3 * size] += 1
        c *= z[:, size : 2 * size]
        c += np.multiply(z[:, :size], z[:, 3 * size :], out=own)
        c *= 0.5
        h = np.multiply(z[:, 2 * size : 3 * size], np.tanh(c, out=own), out=states[t])
    return states


def _may_hold_tags(scores: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Which windows' best sequence can have another tag than 0, which scores 0 everywhere.

    The most that any run of other tags can gain is the largest sum over neighbouring
    characters, with the best steps into, inside and out of the run.
    """
    into, inside, out = (float(part.max() - step[0, 0]) for part in (step[0, 1:], step[1:, 1:], step[1:, 0]))
    best = np.maximum.reduce([scores[:, :, k] for k in range(1, scores.shape[2])]) + inside
    # A run at the beginning or end of the window needs no step there.
    best[0] += max(0.0, -into)
    best[-1] += max(0.0, -out)
    run = top = best[0]
    for now in best[1:]:
        run = now + np.maximum(run, 0)
        top = np.maximum(top, run)
    return top > inside - into - out


def decode(model: Tagger, inputs: np.ndarray) -> np.ndarray:
    """The best tag sequence of every window (window, character)."""
    size = model.again.shape[1]
    # Only differences between tags count, so tag 0 scores 0 everywhere.
    out = model.out - model.out[:, :1]
    shape = (*inputs.shape[::-1], out.shape[1])
    ahead, behind = _states(inputs, model.enter[0], model.again[0]), _states(inputs[:, ::-1], model.enter[1], model.again[1])
    scores = (ahead.reshape(-1, size) @ (out[:size] / 2)).reshape(shape)
    scores += (behind.reshape(-1, size) @ (out[size:-1] / 2)).reshape(shape)[::-1]
    scores += out[-1]
    tags = np.zeros(inputs.shape, dtype=np.int8)
    open_ = np.flatnonzero(_may_hold_tags(scores, model.step))
    if not len(open_):
        return tags
    scores = scores[:, open_]
    best, came = scores[0], np.empty(scores.shape, dtype=np.int8)
    for t in range(1, len(scores)):
        ways = best[:, :, None] + model.step
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    last = best.argmax(axis=1)
    for t in reversed(range(len(scores))):
        tags[open_, t] = last
        last = came[t][np.arange(len(open_)), last]
    return tags
