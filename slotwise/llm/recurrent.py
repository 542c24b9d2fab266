"""A small gated recurrent language model in numpy.

Tokens are ids below the model's size. The first ones are words of their own,
dealt to classes of equal size; the others are classes without members
here, such as "some rare word". The output is factored: first the class is
predicted, then the word within it. Each token has a row of weights for the
gates, which spares an embedding and its projection. Token 0 ends a text and
clears the state.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

HIDDEN = 16
CLASS = 64
STEPS, SCORED_STEPS = 16, 64
LANES, SCORED_LANES = 128, 1024
RATE = 0.3
LEAST_UPDATES = 32      # short texts are cut into fewer lanes rather than read in fewer steps
ABSENT = -1e4       # the bias of places in a class that hold no word


def new_model(counts: np.ndarray, words: int) -> dict[str, np.ndarray]:
    """A model that predicts token frequencies, whatever the text before; ``words`` tokens are words of their own."""
    rng = np.random.default_rng(17)
    classes, others = -(-words // CLASS), len(counts) - words
    members = np.zeros(classes * CLASS)
    members[:words] = counts[:words] + 0.5
    members = members.reshape(classes, CLASS)
    of_class = np.append(members.sum(1), counts[words:] + 0.5)
    with np.errstate(divide="ignore"):
        bias = np.maximum(np.log(members / members.sum(1, keepdims=True)), ABSENT)
    model = {"gates": rng.normal(0, 0.1, (len(counts), 3 * HIDDEN)), "state": rng.normal(0, 0.15, (HIDDEN, 3 * HIDDEN)),
             "classes": np.vstack([np.zeros((HIDDEN, classes + others)), np.log(of_class / of_class.sum())]),
             "words": np.concatenate([np.zeros((classes, HIDDEN, CLASS)), bias[:, None]], 1)}
    return {name: value.astype(np.float32) for name, value in model.items()}


def _run(model: dict, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The states after reading ``tokens`` (step, lane), each with a 1 for the bias, and what the way back needs."""
    given, keep = model["gates"].take(tokens, 0), (tokens != 0).astype(state.dtype)[..., None]
    gates, given = -given[..., :2 * HIDDEN], given[..., 2 * HIDDEN:].copy()
    to_gates, to_new = -model["state"][:, :2 * HIDDEN], model["state"][:, 2 * HIDDEN:].copy()
    states = np.ones((*tokens.shape, HIDDEN + 1), state.dtype)
    before, inner, new = np.empty((3, *tokens.shape, HIDDEN), state.dtype)
    for t, gate in enumerate(gates):
        state = np.multiply(state, keep[t], out=before[t])
        gate += state @ to_gates
        np.exp(gate, out=gate)
        gate += 1
        np.reciprocal(gate, out=gate)
        fresh = np.multiply(gate[:, :HIDDEN], np.matmul(state, to_new, out=inner[t]), out=new[t])
        fresh += given[t]
        np.tanh(fresh, out=fresh)
        state = state - fresh
        state *= gate[:, HIDDEN:]
        state += fresh
        states[t, :, :HIDDEN] = state
    return states, (keep, before, inner, gates[..., :HIDDEN], gates[..., HIDDEN:], new)


def _powers(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Turn ``scores``, which a layer's ``weights`` gave, into e to that power; returns the logarithms of the sums by row.

    States lie between -1 and 1, so the weights bound the scores. Only where
    that bound is beyond what 32-bit powers hold are scores shifted.
    """
    most = 0
    if np.abs(weights).sum(-2)[weights[..., -1, :] > ABSENT].max() > 80:
        most = scores.max(1)
        scores -= most[:, None]
    np.exp(scores, out=scores)
    return np.log(scores @ np.ones(scores.shape[1], scores.dtype)) + most


def _log_probabilities(model: dict, states: np.ndarray, targets: np.ndarray, learn: dict | None = None) -> np.ndarray:
    """ln p of each target after its state; ``learn`` takes up the gradients and, as ``back``, those of the states."""
    classes, words = model["classes"], model["words"]
    own_words = len(words) * CLASS - model["unused"]
    of_class = np.where(targets < own_words, targets // CLASS, targets + (len(words) - own_words)).astype(np.uint16)
    order = np.argsort(of_class, kind="stable")     # so that the words of a class stand together
    states, of_class, row = states[order], of_class[order], np.arange(len(order))
    ends = np.searchsorted(of_class, np.arange(len(words) + 1))
    parts = [(k, slice(ends[k], ends[k + 1])) for k in np.flatnonzero(np.diff(ends))]
    own = slice(ends[-1])
    member = targets[order[own]] % CLASS

    odds, inside = states @ classes, np.empty((ends[-1], CLASS), states.dtype)
    for k, part in parts:
        np.matmul(states[part], words[k], out=inside[part])
    ln_p, of_member = odds[row, of_class], inside[row[own], member]
    total, total_inside = _powers(odds, classes), _powers(inside, words)
    ln_p -= total
    ln_p[own] += of_member - total_inside
    found = np.empty_like(ln_p)
    found[order] = ln_p
    if learn is not None:
        for powers, at in (odds, of_class), (inside, member):
            powers /= (powers @ np.ones(powers.shape[1], powers.dtype))[:, None]
            powers[row[:len(at)], at] -= 1
        learn["classes"], learn["words"] = states.T @ odds, np.zeros_like(words)
        back = odds @ classes[:HIDDEN].T
        for k, part in parts:
            np.matmul(states[part].T, inside[part], out=learn["words"][k])
            back[part] += inside[part] @ words[k, :HIDDEN].T
        learn["back"] = np.empty_like(back)
        learn["back"][order] = back
    return found


def _gradients(model: dict, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
    """Gradients of one window (step, lane), going back no further than its start, and the state after it."""
    states, (keep, before, inner, reset, stay, new) = _run(model, inputs, state)
    learn = {}
    loss = -_log_probabilities(model, states.reshape(-1, HIDDEN + 1), targets.ravel(), learn).sum()
    back = learn.pop("back").reshape(new.shape)
    # What a change of the state after each step means for its gates, and for what they take from the state before.
    slopes = np.empty((*inputs.shape, 3, HIDDEN), state.dtype)
    on_new = (1 - stay) * (1 - new * new)
    slopes[..., 0, :] = on_new * inner * reset * (1 - reset)
    slopes[..., 1, :] = (before - new) * stay * (1 - stay)
    slopes[..., 2, :] = on_new * reset
    carried, to_state = np.zeros_like(state), np.ascontiguousarray(model["state"].T)
    for t in range(len(inputs) - 1, -1, -1):
        back[t] += carried
        slopes[t] *= back[t][:, None]
        carried = slopes[t].reshape(-1, 3 * HIDDEN) @ to_state
        carried += back[t] * stay[t]
        carried *= keep[t]
    learn["state"] = before.reshape(-1, HIDDEN).T @ slopes.reshape(-1, 3 * HIDDEN)
    slopes[..., 2, :] = back * on_new
    read = inputs.ravel().astype(np.uint16)
    order = np.argsort(read, kind="stable")
    starts = np.flatnonzero(np.diff(read[order], prepend=read[order[0]] + 1))
    learn["gates"] = (read[order[starts]], np.add.reduceat(slopes.reshape(-1, 3 * HIDDEN)[order], starts))
    return learn, states[-1, :, :HIDDEN], float(loss)


def train(model: dict[str, np.ndarray], blocks: Iterable[np.ndarray], words: int) -> tuple[dict[str, np.ndarray], int]:
    """The model after adaptive gradient descent along all tokens of ``blocks``, and how many those are.

    The texts of a block, one after the other, are cut into lanes that are
    read side by side. Empty texts fill up the last lane.
    """
    model = {name: value.copy() for name, value in model.items()} | {"unused": -words % CLASS}
    squares = {name: np.full_like(value, 1e-4) for name, value in model.items() if name != "unused"}
    seen = 0
    for tokens in blocks:
        seen += len(tokens)
        lanes = max(1, min(LANES, len(tokens) // (LEAST_UPDATES * STEPS)))
        targets = np.append(tokens, np.zeros(-len(tokens) % lanes, tokens.dtype)).reshape(lanes, -1).T
        inputs = np.vstack([np.zeros((1, lanes), targets.dtype), targets[:-1]])
        state = np.zeros((lanes, HIDDEN), np.float32)
        for start in range(0, len(targets), STEPS):
            part = slice(start, start + STEPS)
            learn, state, _ = _gradients(model, inputs[part], targets[part], state)
            for name, gradient in learn.items():
                rows, gradient = gradient if isinstance(gradient, tuple) else (slice(None), gradient)
                gradient = gradient / targets[part].size
                squares[name][rows] += gradient * gradient
                model[name][rows] -= RATE * gradient / np.sqrt(squares[name][rows])
    del model["unused"]
    return model, seen


def score(model: dict[str, np.ndarray], texts: list[np.ndarray], words: int) -> np.ndarray:
    """ln p of each text, a non-empty array of tokens, read as a whole.

    Texts are dealt to lanes that are read side by side, window after window,
    each lane keeping its state; lanes that are done drop out.
    """
    model = model | {"unused": -words % CLASS}
    full = sum(map(len, texts)) // max(map(len, texts), default=1)        # with more lanes some would lie idle
    lanes = [(0, i, []) for i in range(min(SCORED_LANES, full, len(texts)))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        size, lane, held = lanes[0]
        held.append(i)
        heapq.heapreplace(lanes, (size + len(texts[i]), lane, held))
    lanes.sort(key=lambda lane: -lane[0])
    sizes = np.array([size for size, _, _ in lanes])
    targets = np.zeros((sizes.max(initial=0), len(lanes)), np.int64)
    for lane, (size, _, held) in enumerate(lanes):
        targets[:size, lane] = np.concatenate([texts[i] for i in held])
    found = np.zeros(targets.shape, np.float32)
    state, last = np.zeros((len(lanes), HIDDEN), np.float32), np.zeros((1, len(lanes)), np.int64)
    for start in range(0, len(targets), SCORED_STEPS):
        active = int((sizes > start).sum())
        part = targets[start:start + SCORED_STEPS, :active]
        states, _ = _run(model, np.vstack([last[:, :active], part[:-1]]), state[:active])
        found[start:start + SCORED_STEPS, :active] = _log_probabilities(
            model, states.reshape(-1, HIDDEN + 1), part.ravel()).reshape(part.shape)
        state, last = states[-1, :, :HIDDEN], part[-1:]
    totals = np.empty(len(texts))
    for lane, (size, _, held) in enumerate(lanes):
        lengths = [len(texts[i]) for i in held]
        totals[held] = np.add.reduceat(found[:size, lane].astype(np.float64), np.cumsum([0, *lengths[:-1]]))
    return totals
