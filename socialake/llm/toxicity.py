"""Toxic text, by a bidirectional gated recurrent network with attention pooling.

A word enters the network as the evidence that each of its spellings (the word itself, its
affixes and character n-grams) gives for toxicity in the labelled texts. Two recurrent layers
read every window of words in both directions, attention weighs the words, and the most toxic
window gives the text its score. Windows overlap by half, so no phrase is cut everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from socialake.llm.text import blocks, find_words, text_bytes
from socialake.llm.training import Adam, bounded_sample
from socialake.llm.words import SLOTS, TABLE_ROWS, spelling, split_long

WINDOW, STEP = 32, 16
_BATCH = 8_192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and document of every window; a document has at least one."""
    sizes = np.diff(bounds)
    count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    doc = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return bounds[doc] + start, np.minimum(WINDOW, sizes[doc] - start), doc


def gather(values: np.ndarray, which: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows as (step, window, feature), and which steps hold a word.

    ``values`` has a row for each distinct word, ``which`` names that of every word of the texts.
    """
    at = first + np.arange(WINDOW)[:, None]
    inside = np.arange(WINDOW)[:, None] < sizes
    word = np.append(which, len(values))[np.where(inside, at, len(which))]
    return np.concatenate([values, np.zeros((1, SLOTS), np.float32)])[word], inside


class Network:
    """Weights of the two recurrent layers, the attention and the output."""

    def __init__(self, inputs: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.w = {}
        for side in ("f", "b"):
            self.w[side + "x"] = rng.normal(0, 0.3, (inputs, 3 * hidden)).astype(np.float32)
            self.w[side + "h"] = rng.normal(0, 0.3, (hidden, 3 * hidden)).astype(np.float32)
            self.w[side + "0"] = np.zeros(3 * hidden, np.float32)
        self.w["look"] = rng.normal(0, 0.3, 2 * hidden).astype(np.float32)
        self.w["out"] = rng.normal(0, 0.3, 2 * hidden).astype(np.float32)
        self.w["bias"] = np.full(1, -1, np.float32)

    def _read(self, side: str, x: np.ndarray, inside: np.ndarray, keep: bool):
        """States after every step of one direction; padding leaves the state as it is."""
        h, n = self.hidden, x.shape[1]
        given = x @ self.w[side + "x"] + self.w[side + "0"]
        state, states, memory = np.zeros((n, h), np.float32), np.zeros((WINDOW, n, h), np.float32), []
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            gates = _sigmoid(given[t, :, : 2 * h] + state @ self.w[side + "h"][:, : 2 * h])
            reset, update = gates[:, :h], gates[:, h:] * inside[t][:, None]
            new = np.tanh(given[t, :, 2 * h :] + (reset * state) @ self.w[side + "h"][:, 2 * h :])
            if keep:
                memory.append((t, state, gates, new))
            state = state + update * (new - state)
            states[t] = state
        return states, memory

    def forward(self, x: np.ndarray, inside: np.ndarray, keep: bool = False):
        """Logit of every window, and what the backward pass needs."""
        sides = {s: self._read(s, x, inside, keep) for s in ("f", "b")}
        both = np.concatenate([sides["f"][0], sides["b"][0]], axis=2)
        looks = np.where(inside, both @ self.w["look"], -30.0)
        share = np.exp(looks - looks.max(0))
        share = share / share.sum(0)
        pooled = (share[:, :, None] * both).sum(0)
        return pooled @ self.w["out"] + self.w["bias"][0], (both, share, pooled, sides)

    def gradients(self, x: np.ndarray, inside: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, back through attention and time."""
        logit, (both, share, pooled, sides) = self.forward(x, inside, keep=True)
        slope = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        g = {"out": pooled.T @ slope, "bias": np.array([slope.sum()], np.float32)}
        to_pool = slope[:, None] * self.w["out"]
        to_share = (both * to_pool).sum(2)
        to_look = share * (to_share - (share * to_share).sum(0)) * inside
        g["look"] = np.einsum("tnh,tn->h", both, to_look)
        to_both = share[:, :, None] * to_pool + to_look[:, :, None] * self.w["look"]
        h = self.hidden
        for place, side in enumerate(("f", "b")):
            recurrent = self.w[side + "h"]
            g_h, given = np.zeros_like(recurrent), np.zeros((*x.shape[:2], 3 * h), np.float32)
            carry = np.zeros((x.shape[1], h), np.float32)
            for t, state, gates, new in reversed(sides[side][1]):
                carry = carry + to_both[t, :, place * h : (place + 1) * h]
                reset, update, live = gates[:, :h], gates[:, h:], inside[t][:, None]
                to_new = carry * update * live * (1 - new**2)
                to_reset_state = to_new @ recurrent[:, 2 * h :].T
                to_update = carry * (new - state) * live * update * (1 - update)
                to_reset = to_reset_state * state * reset * (1 - reset)
                to_gates = np.concatenate([to_reset, to_update], axis=1)
                g_h[:, : 2 * h] += state.T @ to_gates
                g_h[:, 2 * h :] += (reset * state).T @ to_new
                given[t] = np.concatenate([to_gates, to_new], axis=1)
                carry = carry * (1 - update * live) + to_reset_state * reset + to_gates @ recurrent[:, : 2 * h].T
            g[side + "h"] = g_h
            g[side + "x"] = np.einsum("tni,tnj->ij", x, given)
            g[side + "0"] = given.sum((0, 1))
        return g


@dataclass
class ToxicityModel:
    """Evidence of each spelling feature, and the network that reads it."""

    evidence: np.ndarray
    network: Network

    def score(self, raw: np.ndarray, words) -> np.ndarray:
        """0 to 1 for each document: its most toxic window."""
        features, which = spelling(raw, words) if len(words.hashes) else (np.zeros((0, SLOTS), np.int64), np.zeros(0, np.int64))
        values = self.evidence[features]
        first, sizes, doc = windows(words.bounds)
        best = np.zeros(len(words.bounds) - 1)
        for at in range(0, len(doc), _BATCH):
            part = slice(at, at + _BATCH)
            logit, _ = self.network.forward(*gather(values, which, first[part], sizes[part]))
            np.maximum.at(best, doc[part], _sigmoid(logit.astype(np.float64)))
        return best


def _evidence(features: np.ndarray, which: np.ndarray, bounds: np.ndarray, label: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log odds of toxic texts among the ``rows`` that hold each spelling feature, drawn to 0 where few do."""
    counts = np.zeros((2, TABLE_ROWS))
    for row in rows:
        held = np.unique(features[np.unique(which[bounds[row] : bounds[row + 1]])])
        counts[label[row], held] += 1
    shares = (counts + 0.5) / (np.bincount(label[rows], minlength=2)[:, None] + 1)
    trust = counts.sum(0) / (counts.sum(0) + 4)
    return (np.clip(np.log(shares[1] / shares[0]), -2, 4) * trust).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3_000, hidden: int = 8, epochs: int = 12, seed: int = 9) -> ToxicityModel | None:
    """Fit on at most ``sample`` toxic and as many clean documents, as ``labels`` (doc_id, toxic) has them; None without either.

    Evidence for the network's training comes from the other half of the rows, so it learns how
    far to trust it. Of each text it sees the window with the most evidence; of clean texts,
    also random ones.
    """
    rows = []
    for toxic in (0, 1):
        chosen = bounded_sample(docs.where("text IS NOT NULL"), labels.where(f"toxic = {toxic}").select("doc_id"), sample)
        rows += sorted((r["doc_id"], r["text"], toxic) for r in chosen.select("doc_id", "text").collect())
    label = np.array([toxic for *_, toxic in rows], dtype=np.int64)
    if len(set(label.tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    data, offsets = text_bytes(pa.array([text for _, text, _ in rows]))
    words = split_long(find_words(data, offsets))
    features, which = spelling(data[offsets[0] : offsets[-1]], words)
    first, sizes, doc = windows(words.bounds)
    half = rng.permutation(len(rows)) % 2
    x, inside, target = [], [], []
    for side in (0, 1):
        values = _evidence(features, which, words.bounds, label, np.flatnonzero(half != side))[features]
        total = np.concatenate([[0.0], np.cumsum(np.maximum(values, 0.5).sum(1)[which], dtype=np.float64)])
        strength = total[first + sizes] - total[first]
        mine = np.flatnonzero(half[doc] == side)
        order = mine[np.lexsort((-strength[mine], doc[mine]))]
        top = order[np.concatenate([[True], doc[order][1:] != doc[order][:-1]])]
        clean = mine[label[doc[mine]] == 0]
        more = rng.choice(clean, min(len(clean), 3 * len(top)), replace=False)
        picked = np.concatenate([top, more])
        a, b = gather(values, which, first[picked], sizes[picked])
        x.append(a)
        inside.append(b)
        target.append(label[doc[picked]])
    x, inside, target = np.concatenate(x, axis=1), np.concatenate(inside, axis=1), np.concatenate(target)
    network = Network(SLOTS, hidden, seed)
    adam, batch = Adam(network.w, 0.01), 256
    for _ in range(max(epochs, 150 * batch // len(target))):
        order = rng.permutation(len(target))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            adam.update(network.gradients(x[:, pick], inside[:, pick], target[pick]))
    return ToxicityModel(_evidence(features, which, words.bounds, label, np.arange(len(label))), network)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every row, from its whole text.

    A null or blank text is one empty window and gets the score of an empty text. Without a
    model every score is 0. Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known = shared.value
        for batch in batches:
            values = np.zeros(batch.num_rows)
            data, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets):
                if known:
                    values[first:last] = known.score(data[offsets[first] : offsets[last]], split_long(find_words(data, offsets[first : last + 1])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(values)], names=["doc_id", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, toxicity double")
