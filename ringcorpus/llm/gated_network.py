"""A gated recurrent network over word ids, in NumPy, with a class-factored output.

The next word's chance is that of its class times that of the word within its class, so a prediction
costs two small softmaxes instead of one over the vocabulary. Word w has class w // width."""

from __future__ import annotations

import numpy as np

WINDOW = 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def new_parameters(classes: int, width: int, hidden: int) -> dict[str, np.ndarray]:
    """``inputs`` holds each word's contribution to the three gates (reset, update, candidate)."""
    draw = np.random.default_rng(0).normal
    shapes = {"inputs": (classes * width, 3 * hidden), "gates": (hidden, 2 * hidden), "candidate": (hidden, hidden), "bias": (3 * hidden,),
              "classes": (hidden, classes), "class_bias": (classes,), "words": (classes, hidden, width), "word_bias": (classes, width)}
    return {k: (draw(size=s) * (0.0 if "bias" in k else 0.1)).astype(np.float32) for k, s in shapes.items()}


def step(p: dict, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The next state, with the gates and the candidate state."""
    n = h.shape[1]
    given = p["inputs"][x] + p["bias"]
    gates = sigmoid(given[:, : 2 * n] + h @ p["gates"])
    reset, update = gates[:, :n], gates[:, n:]
    new = np.tanh(given[:, 2 * n:] + (reset * h) @ p["candidate"])
    return h + update * (new - h), reset, update, new


def train(tokens: np.ndarray, classes: int, width: int, hidden: int, lanes: int = 64, passes: int = 3) -> dict[str, np.ndarray]:
    """A network fitted to a text in several passes."""
    p = new_parameters(classes, width, hidden)
    seen = new_squares(p)
    for _ in range(passes):
        fit(p, seen, tokens, lanes)
    return p


def new_squares(p: dict) -> dict[str, np.ndarray]:
    return {k: np.full_like(v, 1e-3) for k, v in p.items()}


def fit(p: dict, seen: dict, tokens: np.ndarray, lanes: int = 64, rate: float = 0.05) -> None:
    """Change parameters ``p`` by one pass of back-propagation through windows of WINDOW words; each window
    starts from the state that the one before left. The text is read in ``lanes`` equal parts side by side,
    filled up with its first words. ``seen`` sums the squares of all gradients so far, which shorten the steps."""
    hidden = len(p["gates"])
    lanes = max(1, min(lanes, len(tokens) // (2 * WINDOW)))
    text = np.resize(tokens, -(-len(tokens) // lanes) * lanes).reshape(lanes, -1).T
    h = np.zeros((lanes, hidden), np.float32)
    for at in range(0, len(text) - 1, WINDOW):
        x, y = text[at: at + WINDOW][: len(text) - 1 - at], text[at + 1: at + 1 + WINDOW]
        states, kept = [h], []
        for t in range(len(x)):
            h, *gates = step(p, x[t], h)
            states.append(h)
            kept.append(gates)
        g, back = output_gradient(p, np.concatenate(states[1:]), y.ravel())
        back = back.reshape(len(x), lanes, hidden)
        slopes, carry = np.zeros((len(x), lanes, 3 * hidden), np.float32), np.zeros_like(h)
        g["gates"], g["candidate"] = np.zeros_like(p["gates"]), np.zeros_like(p["candidate"])
        for t in reversed(range(len(x))):
            (reset, update, new), old, d = kept[t], states[t], back[t] + carry
            d_new = d * update * (1 - new**2)
            d_mixed = d_new @ p["candidate"].T
            d_gates = np.concatenate((d_mixed * old * reset * (1 - reset), d * (new - old) * update * (1 - update)), 1)
            g["candidate"] += (reset * old).T @ d_new
            g["gates"] += old.T @ d_gates
            carry = d * (1 - update) + d_mixed * reset + d_gates @ p["gates"].T
            slopes[t] = np.concatenate((d_gates, d_new), 1)
        g["bias"] = slopes.sum(axis=(0, 1))
        for k, v in g.items():
            seen[k] += v**2
            p[k] -= rate * v / np.sqrt(seen[k])
        order = np.argsort(x, axis=None, kind="stable")
        words, first = np.unique(x.ravel()[order], return_index=True)
        summed = np.add.reduceat(slopes.reshape(-1, 3 * hidden)[order], first)
        seen["inputs"][words] += summed**2
        p["inputs"][words] -= rate * summed / np.sqrt(seen["inputs"][words])


def output_gradient(p: dict, h: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean log loss of words ``y`` after states ``h``, for the output and for the states."""
    width = p["words"].shape[2]
    order = np.argsort(y, kind="stable")
    group, place, every = y // width, y[order] % width, np.arange(len(y))
    d_class = np.exp(log_softmax(h @ p["classes"] + p["class_bias"]))
    d_class[every, group] -= 1
    d_class /= len(y)
    g = {"classes": h.T @ d_class, "class_bias": d_class.sum(axis=0), "words": np.zeros_like(p["words"]), "word_bias": np.zeros_like(p["word_bias"])}
    back, cuts = d_class @ p["classes"].T, np.searchsorted(group[order], np.arange(len(p["words"]) + 1))
    for c in np.flatnonzero(np.diff(cuts)):
        on = order[cuts[c]: cuts[c + 1]]
        d_word = np.exp(log_softmax(h[on] @ p["words"][c] + p["word_bias"][c]))
        d_word[every[: len(on)], place[cuts[c]: cuts[c + 1]]] -= 1
        d_word /= len(y)
        g["words"][c], g["word_bias"][c] = h[on].T @ d_word, d_word.sum(axis=0)
        back[on] += d_word @ p["words"][c].T
    return g, back


def log_chances(p: dict, h: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Natural log chance of word ``y`` after each state."""
    width = p["words"].shape[2]
    group, place = y // width, y % width
    out = log_softmax(h @ p["classes"] + p["class_bias"])[np.arange(len(y)), group]
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(len(p["words"]) + 1))
    for c in np.flatnonzero(np.diff(cuts)):
        on = order[cuts[c]: cuts[c + 1]]
        out[on] += log_softmax(h[on] @ p["words"][c] + p["word_bias"][c])[np.arange(len(on)), place[on]]
    return out


def log_likelihoods(p: dict, tokens: np.ndarray, counts: np.ndarray, start: int) -> np.ndarray:
    """Natural log chance of each whole text. ``tokens`` has the texts end to end; each is read from
    word ``start`` and a zero state, and the state goes on from window to window to the text's end."""
    total = np.zeros(len(counts))
    order = np.argsort(-counts, kind="stable")
    lengths, begins = counts[order], (np.cumsum(counts) - counts)[order]
    h, at = np.zeros((len(counts), p["gates"].shape[0]), np.float32), 0
    last = np.full(len(counts), start)
    while len(lengths) and at < lengths[0]:
        states, wanted, rows = [], [], []
        while at < lengths[0] and sum(map(len, rows)) < 16_384:
            live = int(np.searchsorted(-lengths, -at, "left"))  # texts with more than ``at`` words
            h = step(p, last[:live], h[:live])[0]
            last = tokens[begins[:live] + at]
            states.append(h)
            wanted.append(last)
            rows.append(order[:live])
            at += 1
        total += np.bincount(np.concatenate(rows), log_chances(p, np.concatenate(states), np.concatenate(wanted)), len(counts))
    return total
