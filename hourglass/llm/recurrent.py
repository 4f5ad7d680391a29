"""A small gated recurrent language model in numpy.

Words enter as rows of gate inputs.  The output is factored: first the class of
the next word, then the word within its class, so a step costs about twice the
square root of the vocabulary.  Training truncates backpropagation at the ends
of short windows; scoring carries the state across windows, so every word is
predicted from the whole document before it.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class RecurrentModel:
    """``classes * per_class`` words; ids run through the classes in order."""

    inputs: np.ndarray       # word -> update, reset and candidate gate inputs
    recurrent: np.ndarray    # state -> the same three
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray      # one matrix per class
    word_bias: np.ndarray

    @property
    def start(self) -> int:
        """The id that ends every document and stands before the first word."""
        return 1


def new_model(counts: np.ndarray, classes: int, state: int, seed: int = 5) -> RecurrentModel:
    """A model that predicts the words' frequencies, whatever came before."""
    rng = np.random.default_rng(seed)
    per_class = len(counts) // classes
    share = (counts.reshape(classes, per_class) + 0.5) / (counts.sum() + 0.5 * len(counts))
    by_class = share.sum(axis=1)
    noise = lambda *shape: rng.normal(0, 0.08, shape).astype(np.float32)
    return RecurrentModel(noise(len(counts), 3 * state), noise(state, 3 * state), noise(state, classes),
                          np.log(by_class).astype(np.float32), noise(classes, state, per_class),
                          np.log(share / by_class[:, None]).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In the place of ``x``."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _step(model: RecurrentModel, words: np.ndarray, state: np.ndarray):
    """The next state, and what backpropagation needs of this step."""
    size = state.shape[1]
    given, held = np.take(model.inputs, words, axis=0), state @ model.recurrent
    gates = _sigmoid(given[:, :2 * size] + held[:, :2 * size])
    update, reset = gates[:, :size], gates[:, size:]
    candidate = np.tanh(given[:, 2 * size:] + reset * held[:, 2 * size:])
    return candidate + update * (state - candidate), (update, reset, candidate, held[:, 2 * size:])


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities, and the logarithm of what they were divided by."""
    peak = scores.max(axis=1, keepdims=True)
    np.exp(scores - peak, out=(powers := np.empty_like(scores)))
    total = powers.sum(axis=1, keepdims=True)
    return powers / total, (np.log(total) + peak)[:, 0]


def _class_runs(words: np.ndarray, per_class: int):
    """For each class among ``words``, the places that hold one of its words."""
    classes = (words // per_class).astype(np.uint8 if words.max(initial=0) < 256 * per_class else np.int64)
    order = np.argsort(classes, kind="stable")
    cuts = np.flatnonzero(np.diff(classes[order])) + 1
    return [(int(classes[run[0]]), run) for run in np.split(order, cuts) if len(run)]


def log_probabilities(model: RecurrentModel, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log probability of each word after its state."""
    per_class = model.word_bias.shape[1]

    def chosen(scores, which):
        own = scores[np.arange(len(which)), which]
        np.exp(scores, out=scores)
        return own - np.log(scores @ np.ones(scores.shape[1], scores.dtype))

    found = chosen(states @ model.to_class + model.class_bias, words // per_class)
    for one, run in _class_runs(words, per_class):
        found[run] += chosen(states[run] @ model.to_word[one] + model.word_bias[one], words[run] % per_class)
    return found


def _gradients(model: RecurrentModel, before: np.ndarray, after: np.ndarray, state: np.ndarray):
    """Gradients over one window (time by stream), and the state after it."""
    size, per_class = state.shape[1], model.word_bias.shape[1]
    states, kept = [], []
    for words in before:
        state = state * (words != model.start)[:, None]
        states.append(state)
        state, cache = _step(model, words, state)
        kept.append(cache)
    # taken anew, as a state is set to zero before the next document begins
    outputs = np.concatenate([c + u * (s - c) for s, (u, _, c, _) in zip(states, kept)])
    targets = after.ravel()
    grads = {name: np.zeros_like(value) for name, value in vars(model).items()}
    scale = np.float32(1 / len(targets))
    guess, _ = _softmax(outputs @ model.to_class + model.class_bias)
    guess[np.arange(len(targets)), targets // per_class] -= 1
    guess *= scale
    grads["to_class"], grads["class_bias"] = outputs.T @ guess, guess.sum(axis=0)
    flow = guess @ model.to_class.T
    for one, run in _class_runs(targets, per_class):
        guess, _ = _softmax(outputs[run] @ model.to_word[one] + model.word_bias[one])
        guess[np.arange(len(run)), targets[run] % per_class] -= 1
        guess *= scale
        grads["to_word"][one], grads["word_bias"][one] = outputs[run].T @ guess, guess.sum(axis=0)
        flow[run] += guess @ model.to_word[one].T
    flow = flow.reshape(*before.shape, size)
    back, inputs = np.zeros_like(state), np.empty((*before.shape, 3 * size), np.float32)
    for t in range(len(before) - 1, -1, -1):
        update, reset, candidate, held = kept[t]
        back = back + flow[t]
        inner = back * (1 - update) * (1 - candidate ** 2)
        inputs[t, :, :size] = back * (states[t] - candidate) * update * (1 - update)
        inputs[t, :, size:2 * size] = inner * held * reset * (1 - reset)
        inputs[t, :, 2 * size:] = inner
        through = np.concatenate([inputs[t, :, :2 * size], inner * reset], axis=1)
        grads["recurrent"] += states[t].T @ through
        back = (back * update + through @ model.recurrent.T) * (before[t] != model.start)[:, None]
    words = before.ravel()
    order = np.argsort(words, kind="stable")
    first = np.concatenate([[0], np.flatnonzero(np.diff(words[order])) + 1])
    grads["inputs"][words[order][first]] = np.add.reduceat(inputs.reshape(-1, 3 * size)[order], first, axis=0)
    return grads, state


def train(model: RecurrentModel, chunks: Iterable[np.ndarray], rate: float, most_streams: int = 512,
          window: int = 24, least_turns: int = 80) -> int:
    """One pass over chunks of whole documents, each closed by the end id; returns the number of words.

    A chunk is read by many streams side by side, fewer in a short one.  They
    overlap by a few words where the length does not divide evenly.
    """
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in vars(model).items()}
    turn = total = 0
    for chunk in chunks:
        words = np.concatenate([[model.start], chunk]).astype(np.int64)
        streams = min(max(len(chunk) // (window * least_turns), 1), most_streams)
        length = -(-len(chunk) // streams)
        places = np.linspace(0, len(chunk) - length, streams).astype(np.int64) + np.arange(length)[:, None]
        before, after = words[places], words[places + 1]
        state = np.zeros((streams, model.recurrent.shape[0]), np.float32)
        for t in range(0, length, window):
            grads, state = _gradients(model, before[t:t + window], after[t:t + window], state)
            turn += 1
            pace = np.float32(rate * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn))
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += np.float32(0.1) * (grad - mean)
                square += np.float32(0.01) * (grad * grad - square)
                getattr(model, name)[...] -= pace * mean / (np.sqrt(square) + np.float32(1e-8))
        total += len(chunk)
    return total


def document_scores(model: RecurrentModel, words: np.ndarray, bounds: np.ndarray, window: int = 64) -> np.ndarray:
    """Natural log probability of every document, end id included.

    Documents run side by side, longest first, so finished ones drop off the
    end; the state passes from window to window.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, left = bounds[:-1][order], lengths[order]
    running = len(left) - np.searchsorted(left[::-1], np.arange(left.max(initial=0) + 1), "right")
    totals = np.zeros(len(order))
    state = np.zeros((len(order), model.recurrent.shape[0]), np.float32)
    for begin in range(0, len(running) - 1, window):
        states, targets, counts = [], [], []
        for t in range(begin, min(begin + window, len(running) - 1)):
            active = running[t]
            previous = words[starts[:active] + t - 1] if t else np.full(active, model.start)
            state, _ = _step(model, previous, state[:active])
            states.append(state)
            targets.append(words[starts[:active] + t])
            counts.append(active)
        found = log_probabilities(model, np.concatenate(states), np.concatenate(targets))
        totals += np.bincount(np.concatenate([np.arange(n) for n in counts]), found, len(totals))
    out = np.empty_like(totals)
    out[order] = totals
    return out
