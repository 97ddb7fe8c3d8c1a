"""Language of every word of mixed-language text, by a linear-chain conditional random field.

Each word scores every language by its spelling (lexicon entry, affixes, character n-grams),
and learned transitions score staying in a language or switching. Forward-backward gives the
probability of each language at each word; a document's language is the one with the largest
share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialake.llm.text import blocks, find_words, text_bytes
from socialake.llm.training import bounded_sample
from socialake.llm.words import SLOTS, TABLE_ROWS, spelling, split_long

BLOCK = 1 << 22


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the summed probability of each transition.

    ``scores`` holds the words of all sequences one after another. Sequences advance side by
    side, the longest first, so each step works on those that are still running.
    """
    labels = scores.shape[1]
    weight = np.exp(transitions)
    emit = np.exp(scores - scores.max(1, keepdims=True))
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")
    ahead, norms = np.zeros_like(emit), np.ones(len(emit))
    state = np.full((len(sizes), labels), 1.0 / labels)
    for t in range(longest):
        rows = begin[: running[t]] + t
        state = state[: running[t]]
        state = (state @ weight if t else state) * emit[rows]
        norm = state.sum(1)
        state = state / norm[:, None]
        ahead[rows], norms[rows] = state, norm
    out, pairs = np.zeros_like(emit), np.zeros((labels, labels))
    back = np.ones((len(sizes), labels))
    for t in range(longest - 1, -1, -1):
        n = running[t]
        rows = begin[:n] + t
        more = running[t + 1] if t + 1 < longest else 0
        if more:
            later = rows[:more] + 1
            message = emit[later] * back[:more] / norms[later][:, None]
            pairs += weight * (ahead[rows[:more]].T @ message)
            back[:more] = message @ weight.T
        out[rows] = ahead[rows] * back[:n]
    return out / out.sum(1, keepdims=True), pairs


@dataclass
class LanguageModel:
    """Languages, the score of every spelling feature for each, and the transition scores."""

    languages: list[str]
    spelling: np.ndarray
    transitions: np.ndarray

    def word_scores(self, raw: np.ndarray, words) -> np.ndarray:
        features, which = spelling(raw, words)
        total = np.zeros((len(features), len(self.languages)))
        for slot in range(SLOTS):
            total += self.spelling[features[:, slot]]
        return total[which]


def fit_language(docs: DataFrame, sample: int = 3_000, sequences: int = 6_000, length: int = 48, epochs: int = 3, seed: int = 3) -> LanguageModel | None:
    """Fit on at most ``sample`` rows with a text and a ``lang``; None if there are none.

    Training sequences switch languages: each is put together from spans of 4 to 24 words of
    random documents, every word labelled with its document's language.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = bounded_sample(usable, usable.select("doc_id"), sample)
    rows = sorted((r["doc_id"], r["lang"], r["text"]) for r in chosen.select("doc_id", "lang", "text").collect())
    languages = sorted({lang for _, lang, _ in rows})
    if not rows:
        return None
    data, offsets = text_bytes(pa.array([text for *_, text in rows]))
    raw, words = data[offsets[0] : offsets[-1]], split_long(find_words(data, offsets))
    features, which = spelling(raw, words)
    label = np.array([languages.index(lang) for _, lang, _ in rows])
    sizes = np.diff(words.bounds)
    rng = np.random.default_rng(seed)
    groups = [np.flatnonzero((label == i) & (sizes > 0)) for i in range(len(languages))]
    groups = [g for g in groups if len(g)]
    if not groups:
        return None
    tokens, gold = np.zeros((sequences, length), np.int64), np.zeros((sequences, length), np.int64)
    for row in range(sequences):
        at = 0
        while at < length:
            group = groups[rng.integers(len(groups))]
            doc = group[rng.integers(len(group))]
            span = min(int(rng.integers(4, 25)), sizes[doc], length - at)
            first = words.bounds[doc] + rng.integers(sizes[doc] - span + 1)
            tokens[row, at : at + span], gold[row, at : at + span] = which[first : first + span], label[doc]
            at += span
    n = len(languages)
    table, transitions = np.zeros((TABLE_ROWS, n)), np.zeros((n, n))
    squares, moved = np.full((TABLE_ROWS, n), 1e-3), np.full((n, n), 1e-3)
    batch = 200
    for _ in range(epochs):
        order = rng.permutation(sequences)
        for at in range(0, sequences, batch):
            pick = order[at : at + batch]
            used, right = features[tokens[pick].ravel()], gold[pick]
            scores = table[used].sum(1)
            found, pairs = marginals(scores, np.full(len(pick), length), transitions)
            found[np.arange(len(found)), right.ravel()] -= 1
            rows_used, position = np.unique(used, return_inverse=True)
            slope = np.stack([np.bincount(position.ravel(), np.repeat(found[:, i], SLOTS), len(rows_used)) for i in range(n)], axis=1) / batch
            squares[rows_used] += slope**2
            table[rows_used] -= 0.2 * slope / np.sqrt(squares[rows_used])
            np.subtract.at(pairs, (right[:, :-1].ravel(), right[:, 1:].ravel()), 1)
            moved += (pairs / batch) ** 2
            transitions -= 0.2 * pairs / batch / np.sqrt(moved)
    return LanguageModel(languages, table, transitions)


def detect_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (share of the text's words) and words per language of every row.

    Whole texts are labelled; long words count once for each of their parts. A text that is null or has no letter is ``und`` with score 0, as
    is every text without a model. Repeated rows are each labelled; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches):
        known = shared.value
        for batch in batches:
            best, score, mixed = [], [], []
            letters = batch.column("letters").to_pylist()
            data, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets, BLOCK):
                words = split_long(find_words(data, offsets[first : last + 1]))
                sizes = np.diff(words.bounds)
                shares = np.zeros((last - first, len(known.languages) if known else 1))
                if known and len(words.hashes):
                    found, _ = marginals(known.word_scores(data[offsets[first] : offsets[last]], words), sizes, known.transitions)
                    total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
                    shares = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(sizes, 1)[:, None]
                for row, share in enumerate(shares):
                    known_text = known and letters[first + row] and sizes[row]
                    top = int(np.argmax(share))
                    best.append(known.languages[top] if known_text else "und")
                    score.append(float(np.clip(share[top], 0, 1)) if known_text else 0.0)
                    mixed.append([float(x) for x in share * sizes[row]] if known_text else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(mixed, pa.list_(pa.float64()))],
                names=["doc_id", "lang_pred", "score", "language_words"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(detect, "doc_id long, lang_pred string, score double, language_words array<double>")
