"""A small gated recurrent network over words, in numpy, with a class-factored output.

Words are numbered by falling frequency and belong to classes of neighbouring
numbers. The probability of a word is that of its class times that of the word
in its class, both given the state after the words before it, so a step costs
two short softmaxes instead of one over the vocabulary.

Many documents run side by side in lanes. A lane holds whole documents one
after another; the state starts at zero with each document and is carried from
window to window, in scoring to the document's end and in training without
gradients past the window (truncated backpropagation through time).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 32
CLASS_SIZE = 64
STEPS = 32
# Largest log-weight of a word or class, so that its exponential stays finite in 32 bits.
LARGEST = 80
Weights = dict[str, np.ndarray]


def initial(frequencies: np.ndarray, hidden: int = HIDDEN, seed: int = 0, kind: type = np.float32) -> Weights:
    """Weights that predict every word by its frequency; their number must be a multiple of CLASS_SIZE."""
    rng, classes = np.random.default_rng(seed), len(frequencies) // CLASS_SIZE
    share = (frequencies + 1.0) / (frequencies + 1.0).sum()
    by_class = share.reshape(classes, CLASS_SIZE)
    return {k: v.astype(kind) for k, v in {
        "word_in": rng.normal(0, 0.3, (len(share), 3 * hidden)), "state": rng.normal(0, 0.5 / hidden ** 0.5, (hidden, 3 * hidden)),
        "class_out": rng.normal(0, 0.05, (hidden, classes)), "class_bias": np.log(by_class.sum(1)),
        "word_out": rng.normal(0, 0.05, (classes, hidden, CLASS_SIZE)),
        "word_bias": np.log(by_class / by_class.sum(1, keepdims=True))}.items()}


def lanes(docs: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents to ``count`` lanes of similar length, longest lane first.

    Returns words and document numbers, shape (steps, lanes); -1 where a lane has ended.
    """
    count = max(1, min(count, len(docs)))
    held, size = [[] for _ in range(count)], np.zeros(count, np.int64)
    for d in sorted(range(len(docs)), key=lambda d: -len(docs[d])):
        lane = int(size.argmin())
        held[lane].append(d)
        size[lane] += len(docs[d])
    words, owner = (np.full((int(size.max(initial=0)), count), -1, np.int32) for _ in range(2))
    for column, lane in enumerate(np.argsort(-size, kind="stable")):
        if held[lane]:
            words[:size[lane], column] = np.concatenate([docs[d] for d in held[lane]])
            owner[:size[lane], column] = np.repeat(held[lane], [len(docs[d]) for d in held[lane]])
    return words, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function; overwrites ``x``."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _forward(w: Weights, words: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States before each word, and what going backwards needs; ``fresh`` marks the first words of documents."""
    h, before, kept = state.shape[1], [], []
    for word, new in zip(words, fresh):
        if new.any():
            state = state * ~new[:, None]
        before.append(state)
        x, s = w["word_in"][word], state @ w["state"]
        gates = _sigmoid(x[:, :2 * h] + s[:, :2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        fill = reset * s[:, 2 * h:]
        fill += x[:, 2 * h:]
        np.tanh(fill, out=fill)
        kept.append((update, reset, fill, s[:, 2 * h:]))
        state = fill + update * (state - fill)
    return np.stack([*before, state]), kept


def _picked(x: np.ndarray, place: np.ndarray, errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-softmax of each row of ``x`` at ``place`` and, if wanted, its gradient over the row; overwrites ``x``."""
    rows = np.arange(len(x))
    np.minimum(x, LARGEST, out=x)
    own = x[rows, place]
    total = np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype)
    if errors:
        x /= -total[:, None]
        x[rows, place] += 1
    return own - np.log(total), x if errors else None


def _predicted(w: Weights, states: np.ndarray, words: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each word given its state; with ``grads``, adds to them and returns the states' gradient."""
    group, place = np.divmod(words, CLASS_SIZE)
    out, error = _picked(states @ w["class_out"] + w["class_bias"], group, grads is not None)
    back = None
    if grads is not None:
        grads["class_out"] += states.T @ error
        grads["class_bias"] += error.sum(0)
        back = error @ w["class_out"].T
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part):
            g, own = group[part[0]], states[part]
            inside, error = _picked(own @ w["word_out"][g] + w["word_bias"][g], place[part], grads is not None)
            out[part] += inside
            if grads is not None:
                grads["word_out"][g] += own.T @ error
                grads["word_bias"][g] += error.sum(0)
                back[part] += error @ w["word_out"][g].T
    return out, back


def _backward(w: Weights, words: np.ndarray, fresh: np.ndarray, before: np.ndarray, kept: list, outer: np.ndarray,
              grads: Weights) -> None:
    """Add the gradients of the recurrent weights; ``outer`` is the gradient of each word's state from its prediction."""
    h, carried, to_words = before.shape[2], np.zeros_like(before[0]), []
    for t in range(len(words) - 1, -1, -1):
        update, reset, fill, s_fill = kept[t]
        to_fill = carried * (1 - update) * (1 - fill * fill)
        to_update = carried * (before[t] - fill) * update * (1 - update)
        to_reset = to_fill * s_fill * reset * (1 - reset)
        to_words.append(np.concatenate([to_update, to_reset, to_fill], 1))
        to_state = np.concatenate([to_update, to_reset, to_fill * reset], 1)
        grads["state"] += before[t].T @ to_state
        carried = (carried * update + to_state @ w["state"].T + outer[t]) * ~fresh[t][:, None]
    order = np.argsort(words, axis=None, kind="stable")
    used, first = np.unique(words.ravel()[order], return_index=True)
    grads["word_in"][used] += np.add.reduceat(np.concatenate(to_words[::-1])[order], first)


def _windows(words: np.ndarray, owner: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(words, document numbers, first-word marks) of each window, cut to the lanes that go on through it."""
    first = np.ones(owner.shape, bool)
    first[1:] = owner[1:] != owner[:-1]
    at = 0
    sizes = (words >= 0).sum(0)
    while at < len(words):
        active = int((sizes > at).sum())
        end = min(at + steps, int(sizes[:active].min()))
        yield words[at:end, :active], owner[at:end, :active], first[at:end, :active]
        at = end


def score(w: Weights, docs: list[np.ndarray], count: int = 256, steps: int = 2 * STEPS) -> np.ndarray:
    """Natural log-probability of each whole document (an array of word numbers)."""
    total = np.zeros(len(docs))
    words, owner = lanes(docs, count)
    state = np.zeros((words.shape[1], w["state"].shape[0]), w["state"].dtype)
    for part, own, first in _windows(words, owner, steps):
        before, _ = _forward(w, part, first, state[:part.shape[1]])
        state = before[-1]
        logs, _ = _predicted(w, before[:-1].reshape(-1, state.shape[1]), part.ravel())
        total += np.bincount(own.ravel(), logs, len(docs))
    return total


def gradients(w: Weights, words: np.ndarray, first: np.ndarray, state: np.ndarray) -> tuple[Weights, float, np.ndarray]:
    """Gradient of the summed log-probability of one window, that sum, and the state after the window."""
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    before, kept = _forward(w, words, first, state)
    logs, outer = _predicted(w, before[:-1].reshape(-1, state.shape[1]), words.ravel(), grads)
    _backward(w, words, first, before, kept, outer.reshape(before[:-1].shape), grads)
    return grads, float(logs.sum()), before[-1]


def train(w: Weights, docs: list[np.ndarray], count: int = 32, steps: int = STEPS, rate: float = 0.05) -> Weights:
    """One pass over ``docs`` with steps scaled by past gradients (Adagrad); returns new weights."""
    w = {k: v.copy() for k, v in w.items()}
    past = {k: np.full_like(v, 1e-6) for k, v in w.items()}
    words, owner = lanes(docs, count)
    state = np.zeros((words.shape[1], w["state"].shape[0]), w["state"].dtype)
    for part, _, first in _windows(words, owner, steps):
        grads, _, state = gradients(w, part, first, state[:part.shape[1]])
        used = {"word_in": np.unique(part), "word_out": np.unique(part // CLASS_SIZE)}
        for k, g in grads.items():
            rows = used.get(k, slice(None))
            g = g[rows] / part.size
            past[k][rows] += g * g
            w[k][rows] += rate * g / np.sqrt(past[k][rows])
    return w
