"""A small character tagger: bidirectional LSTM with a linear-chain CRF, trained and run in numpy.

Inputs are windows of character classes, a (windows, length) integer array;
outputs are tag sequences of the same shape. All windows of a call advance
together, one position at a time.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(classes: int, tags: int, hidden: int, seed: int) -> Params:
    """Random starting weights: one input row per class for each direction, then the output layer and transitions."""
    rng = np.random.default_rng(seed)
    params: Params = {}
    for side in "fb":
        params[f"x{side}"] = rng.normal(0, 0.3, (classes, 4 * hidden)).astype(np.float32)
        params[f"h{side}"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)).astype(np.float32)
        params[f"x{side}"][:, hidden:2 * hidden] += 1.0  # open forget gates
    params["out"] = rng.normal(0, 0.3, (2 * hidden, tags)).astype(np.float32)
    params["bias"] = np.zeros(tags, np.float32)
    params["step"] = np.zeros((tags, tags), np.float32)
    return params


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (length, windows, hidden) of one direction, and what training needs of each step."""
    hidden = wh.shape[0]
    h = c = np.zeros((x.shape[0], hidden), np.float32)
    states, memory = np.empty((x.shape[1], x.shape[0], hidden), np.float32), []
    for t in range(x.shape[1]):
        z = wx[x[:, t]] + h @ wh
        gates = _sigmoid(z[:, :3 * hidden])
        i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
        g = np.tanh(z[:, 3 * hidden:])
        new = f * c + i * g
        squashed = np.tanh(new)
        if keep:
            memory.append((h, c, i, f, o, g, squashed))
        c, h = new, o * squashed
        states[t] = h
    return states, memory


def _lstm_gradient(x: np.ndarray, wh: np.ndarray, dstates: np.ndarray, memory: list,
                   dwx: np.ndarray, dwh: np.ndarray) -> None:
    """Add one direction's weight gradients, given those of its hidden states."""
    dh = dc = np.zeros_like(dstates[0])
    one_hot = np.eye(len(dwx), dtype=dstates.dtype)
    for t in range(len(memory) - 1, -1, -1):
        h, c, i, f, o, g, squashed = memory[t]
        dh = dh + dstates[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - g ** 2)], axis=1)
        dwx += one_hot[x[:, t]].T @ dz
        dwh += h.T @ dz
        dh, dc = dz @ wh.T, dc * f


def emissions(params: Params, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Tag scores (length, windows, tags) before transitions."""
    ahead, memory_f = _lstm(x, params["xf"], params["hf"], keep)
    back, memory_b = _lstm(x[:, ::-1], params["xb"], params["hb"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ params["out"] + params["bias"], (states, memory_f, memory_b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_gradient(params: Params, x: np.ndarray, y: np.ndarray) -> tuple[float, Params]:
    """Mean negative log-likelihood of the tags ``y``, and its gradient."""
    scores, (states, memory_f, memory_b) = emissions(params, x, keep=True)
    length, count, tags = scores.shape
    step, rows = params["step"], np.arange(count)
    alpha, beta = np.empty_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0]
    for t in range(1, length):
        alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + step, 1)
    for t in range(length - 2, -1, -1):
        beta[t] = _log_sum(step + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    dscores = np.exp(alpha + beta - total[None, :, None])
    dstep = np.zeros_like(step)
    truth = np.zeros(count, np.float32)
    for t in range(length):
        truth += scores[t, rows, y[:, t]]
        dscores[t, rows, y[:, t]] -= 1
        if t:
            truth += step[y[:, t - 1], y[:, t]]
            dstep += np.exp(alpha[t - 1][:, :, None] + step + (scores[t] + beta[t])[:, None, :]
                            - total[:, None, None]).sum(0)
            np.subtract.at(dstep, (y[:, t - 1], y[:, t]), 1)
    dscores /= count
    grads = {k: np.zeros_like(v) for k, v in params.items()}
    grads["step"] = dstep / count
    grads["bias"] = dscores.sum((0, 1))
    grads["out"] = np.einsum("tnh,tnk->hk", states, dscores)
    dstates = dscores @ params["out"].T
    hidden = params["hf"].shape[0]
    _lstm_gradient(x, params["hf"], dstates[:, :, :hidden], memory_f, grads["xf"], grads["hf"])
    _lstm_gradient(x[:, ::-1], params["hb"], dstates[::-1, :, hidden:], memory_b, grads["xb"], grads["hb"])
    return float((total - truth).mean()), grads


def train(x: np.ndarray, y: np.ndarray, classes: int, tags: int, hidden: int = 16, epochs: int = 30,
          batch: int = 128, rate: float = 0.03, seed: int = 7) -> Params:
    """Fit a tagger to labelled windows with Adam; the same windows and seed give the same weights."""
    params = new_params(classes, tags, hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    rng, n = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            _, grads = loss_and_gradient(params, x[order[at:at + batch]], y[order[at:at + batch]])
            n += 1
            size = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                params[k] = (params[k] - rate * (mean[k] / (1 - 0.9 ** n))
                             / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)).astype(np.float32)
    return params


def decode(params: Params, x: np.ndarray) -> np.ndarray:
    """The best tag sequence of every window (Viterbi)."""
    scores, _ = emissions(params, x)
    best, came = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        reach = best[:, :, None] + params["step"]
        came[t] = reach.argmax(1)
        best = reach.max(1) + scores[t]
    tags = np.empty(x.shape, np.int8)
    rows = np.arange(len(x))
    tags[:, -1] = best.argmax(1)
    for t in range(len(scores) - 1, 0, -1):
        tags[:, t - 1] = came[t][rows, tags[:, t]]
    return tags
