"""A small causal self-attention model over subword ids, in numpy.

An id has two digits in base ``DIGIT``. The model predicts the first digit from the attended
context and the second from the context and the first, which gives every id a probability
without a sum over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DIGIT = 64
VOCABULARY = DIGIT * DIGIT
END = VOCABULARY - 1
# Stands after a text's end where a window is longer; nothing is learned there.
NONE = VOCABULARY
WIDTH, HIDDEN = 24, 48
CONTEXT, STEP = 32, 16
_BATCH = 128

SHAPES = {
    "embed": (VOCABULARY, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH), "own": (WIDTH, HIDDEN), "seen": (WIDTH, HIDDEN), "shift": (HIDDEN,),
    "first": (HIDDEN, DIGIT), "first_bias": (DIGIT,), "gate": (DIGIT, HIDDEN), "second": (HIDDEN, DIGIT),
    "second_bias": (DIGIT, DIGIT),
}
Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray | None = None, seed: int = 1) -> Weights:
    """Random weights; with the ``counts`` of all ids, the model starts from their frequencies."""
    draw = np.random.default_rng(seed)
    weights = {k: draw.normal(0, 0.5 / np.sqrt(s[0] if k != "embed" else WIDTH), s).astype(np.float32) for k, s in SHAPES.items()}
    weights["gate"] += 1
    if counts is not None:
        share = counts.reshape(DIGIT, DIGIT) + 0.5
        weights["first_bias"] = np.log(share.sum(1) / share.sum()).astype(np.float32)
        weights["second_bias"] = np.log(share / share.sum(1, keepdims=True)).astype(np.float32)
    return weights


def pack(weights: Weights) -> bytes:
    return b"".join(weights[k].tobytes() for k in SHAPES)


def unpack(data: bytes) -> Weights:
    flat, at, weights = np.frombuffer(data, np.float32), 0, {}
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        weights[name], at = flat[at:at + size].reshape(shape).copy(), at + size
    return weights


# Logits are held within these bounds, so exponentials need no shift.
_BOUND = np.float32(60)
_PAST = np.tril(np.ones((CONTEXT, CONTEXT), np.float32))
_SCALE = np.float32(1 / np.sqrt(WIDTH))


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of logits, in their place, and the sum of each row."""
    np.clip(logits, -_BOUND, _BOUND, out=logits)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[-1], logits.dtype)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights, total = _exponentials(logits)
    weights /= total[..., None]
    return weights


def _attend(w: Weights, inputs: np.ndarray, first: int = 0) -> tuple:
    """Hidden states of windows of ids from place ``first`` on; each place sees itself and those before it."""
    x = w["embed"][inputs]
    x += w["place"]
    own = x[:, first:]
    q, k, v = own @ w["query"], x @ w["key"], x @ w["value"]
    q *= _SCALE
    attention = q @ k.transpose(0, 2, 1)
    np.clip(attention, -_BOUND, _BOUND, out=attention)
    np.exp(attention, out=attention)
    attention *= _PAST[first:]
    attention /= (attention @ np.ones(CONTEXT, attention.dtype))[..., None]
    context = attention @ v
    hidden = own @ w["own"]
    hidden += context @ w["seen"]
    hidden += w["shift"]
    return x, q, k, v, attention, context, np.maximum(hidden, 0, out=hidden)


def log_probability(w: Weights, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, first: int = 0) -> np.ndarray:
    """Natural log probability of each counted target, given the inputs up to its place.

    ``targets`` and ``counted`` begin at place ``first`` of the inputs.
    """
    hidden, ids = _attend(w, inputs, first)[-1][counted], targets[counted]
    high, low, rows = ids // DIGIT, ids % DIGIT, np.arange(len(ids))
    total = np.zeros(len(ids), hidden.dtype)
    logits = hidden @ w["first"]
    logits += w["first_bias"]
    for digit in (high, low):
        if digit is low:
            hidden *= w["gate"][high]
            logits = hidden @ w["second"]
            logits += w["second_bias"][high]
        chosen = np.clip(logits[rows, digit], -_BOUND, _BOUND)
        total += chosen - np.log(_exponentials(logits)[1])
    return total


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray) -> Weights:
    """Gradients of the mean loss over all places whose target is an id, not NONE."""
    left_out = np.flatnonzero(targets == NONE)
    inputs, targets = np.minimum(inputs, END), np.minimum(targets, END)
    x, q, k, v, attention, context, hidden = _attend(w, inputs)
    n, g = targets.size, {}
    flat = lambda a: a.reshape(n, -1)
    h, ids, rows = flat(hidden), targets.ravel(), np.arange(n)
    high, low = ids // DIGIT, ids % DIGIT
    error = _softmax(h @ w["first"] + w["first_bias"])
    error[rows, high] -= 1
    error[left_out] = 0
    g["first"], g["first_bias"] = h.T @ error, error.sum(0)
    back = error @ w["first"].T
    gate = w["gate"][high]
    error = _softmax((h * gate) @ w["second"] + w["second_bias"][high])
    error[rows, low] -= 1
    error[left_out] = 0
    g["second"] = (h * gate).T @ error
    chosen = np.eye(DIGIT, dtype=np.float32)[high]
    g["second_bias"] = chosen.T @ error
    gated = error @ w["second"].T
    g["gate"] = chosen.T @ (gated * h)
    back = ((back + gated * gate) * (h > 0)).reshape(hidden.shape)
    g["own"], g["seen"], g["shift"] = flat(x).T @ flat(back), flat(context).T @ flat(back), flat(back).sum(0)
    dx, dcontext = back @ w["own"].T, back @ w["seen"].T
    dattention = dcontext @ v.transpose(0, 2, 1)
    dv = attention.transpose(0, 2, 1) @ dcontext
    ds = attention * (dattention - (dattention * attention).sum(-1, keepdims=True))
    for name, d in (("query", ds @ k * _SCALE), ("key", ds.transpose(0, 2, 1) @ q), ("value", dv)):
        g[name] = flat(x).T @ flat(d)
        dx = dx + d @ w[name].T
    g["place"] = dx.sum(0)
    g["embed"] = np.zeros_like(w["embed"])
    order = np.argsort(inputs, axis=None, kind="stable")
    found, starts = np.unique(inputs.ravel()[order], return_index=True)
    g["embed"][found] = np.add.reduceat(flat(dx)[order], starts)
    return {name: value / np.float32(n - len(left_out)) for name, value in g.items()}


def train(w: Weights, lessons: Iterator[np.ndarray], rate: float) -> Weights:
    """Adam over batches of windows, each of CONTEXT + 1 ids."""
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for step, lesson in enumerate(lessons, start=1):
        for name, g in gradients(w, lesson[:, :-1], lesson[:, 1:]).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            scale = rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
            w[name] -= scale * mean[name] / (np.sqrt(square[name]) + 1e-6)
    return w


def score(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of ids, which ends with END.

    Windows overlap: each moves on by STEP places and scores only the ids that no earlier one
    has, so all but a text's first ids have at least CONTEXT - STEP ids before them.
    """
    lengths = np.array([len(t) for t in texts])
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.concatenate([part for t in texts for part in ([END], t)] + [np.zeros(CONTEXT + 1, np.int64)]).astype(np.int64)
    later = -(-np.maximum(0, lengths - CONTEXT) // STEP)
    owners = np.repeat(np.arange(len(texts)), later)
    starts = (np.arange(len(owners)) - np.repeat(np.cumsum(later) - later, later) + 1) * STEP
    total = np.zeros(len(texts))
    for first, owners, starts in ((0, np.arange(len(texts)), np.zeros(len(texts), np.int64)), (CONTEXT - STEP, owners, starts)):
        places = np.arange(first, CONTEXT)
        for b in range(0, len(starts), _BATCH):
            start, owner = starts[b:b + _BATCH], owners[b:b + _BATCH]
            at = (offsets[owner] + start)[:, None]
            counted = start[:, None] + places < lengths[owner][:, None]
            found = log_probability(w, joined[at + np.arange(CONTEXT)], joined[at + places + 1], counted, first)
            total += np.bincount(np.repeat(owner, counted.sum(1)), found, len(texts))
    return total / np.log(10)
