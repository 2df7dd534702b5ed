"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights by name; f and b are the forward and the backward direction."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, inputs: int, hidden: int, seed: int) -> Labeller:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        weights = {"out": draw(2 * hidden, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            weights |= {f"x{way}": draw(inputs, 4 * hidden), f"h{way}": draw(hidden, 4 * hidden), f"c{way}": np.zeros(4 * hidden, np.float32)}
            weights[f"c{way}"][:hidden] = 1  # remember at first
        return cls(weights)

    def run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States (steps, sequences, hidden) of one direction and what its gradient needs."""
        wx, wh, bias = (self.weights[k + way] for k in "xhc")
        n, given = len(wh), x @ wx + bias
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = given[t] + h @ wh
            gates, new = sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            forget, take, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            live, before = mask[t][:, None], (h, c)
            c = np.where(live, forget * c + take * new, c)
            seen = np.tanh(c)
            h = np.where(live, show * seen, h)
            states[t] = h
            kept.append((t, before, forget, take, show, new, seen, live))
        return states, kept

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """A score for every element; ``x`` is (steps, sequences, inputs), ``mask`` marks real elements."""
        both = np.concatenate([self.run(x, mask, way)[0] for way in "fb"], axis=2)
        return (both @ self.weights["out"])[:, :, 0] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all real elements."""
        runs = {way: self.run(x, mask, way) for way in "fb"}
        both = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        error = (sigmoid((both @ self.weights["out"])[:, :, 0] + self.weights["bias"]) - labels) * mask / np.float32(mask.sum())
        flat = lambda a: a.reshape(-1, a.shape[-1])
        out = {"out": flat(both).T @ error.reshape(-1, 1), "bias": error.sum(keepdims=True)[0]}
        back = error[:, :, None] * self.weights["out"][:, 0]
        n = back.shape[2] // 2
        for way, own in (("f", back[:, :, :n]), ("b", back[:, :, n:])):
            wh, dh, dc = self.weights["h" + way], 0, 0
            dz, before = np.zeros((*x.shape[:2], 4 * n), np.float32), np.zeros((*x.shape[:2], n), np.float32)
            for t, (h, c), forget, take, show, new, seen, live in reversed(runs[way][1]):
                dh = dh + own[t]
                inner = dc + dh * show * (1 - seen**2)
                dz[t] = live * np.concatenate([inner * c * forget * (1 - forget), inner * new * take * (1 - take),
                                               dh * seen * show * (1 - show), inner * take * (1 - new**2)], axis=1)
                before[t] = h
                dc = np.where(live, inner * forget, dc)
                dh = np.where(live, dz[t] @ wh.T, dh)
            out |= {"x" + way: flat(x).T @ flat(dz), "h" + way: flat(before).T @ flat(dz),
                    "c" + way: dz.sum(axis=(0, 1))}
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, filled up to the longest, and the mask of their real elements."""
    longest = max(map(len, sequences))
    x = np.zeros((longest, len(sequences), *sequences[0].shape[1:]), np.float32)
    mask = np.zeros((longest, len(sequences)), bool)
    for k, sequence in enumerate(sequences):
        x[:len(sequence), k], mask[:len(sequence), k] = sequence, True
    return x, mask


def train(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, epochs: int = 12, batch: int = 32,
          rate: float = 0.02, seed: int = 0) -> Labeller:
    """Fit by Adam on shuffled batches."""
    model, rng = Labeller.new(sequences[0].shape[1], hidden, seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(sequences))
        for at in range(0, len(order), batch):
            own, step = order[at:at + batch], step + 1
            x, mask = padded([sequences[k] for k in own])
            y, _ = padded([labels[k] for k in own])
            for name, g in model.gradients(x, mask, y).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g**2 - second[name])
                model.weights[name] -= (rate * (1 - epoch / epochs) * first[name] / (1 - 0.9**step)
                                        / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def classify(model: Labeller, sequences: list[np.ndarray], cells: int = 1 << 15) -> list[np.ndarray]:
    """True or False for every element; sequences of like length run together, about ``cells`` elements at once."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(sequences)
    order = sorted((k for k in range(len(sequences)) if len(sequences[k])), key=lambda k: len(sequences[k]))
    while order:
        count = max(1, min(len(order), cells // len(sequences[order[-1]])))
        own, order = order[-count:], order[:-count]
        chosen = model.logits(*padded([sequences[k] for k in own])) > 0
        for column, k in enumerate(own):
            out[k] = chosen[:len(sequences[k]), column]
    return out
