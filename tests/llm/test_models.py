"""The trained models: gradients and probabilities by brute force, and whole words in any script."""

import itertools
import random

import numpy as np
import pyarrow as pa

from socialake.llm import text
from socialake.llm.language import detect_language, fit_language, marginals
from socialake.llm.text import find_words, text_bytes
from socialake.llm.toxicity import WINDOW, Network, fit_toxicity, score_toxicity
from socialake.llm.words import split_long


def test_word_probabilities_equal_those_of_all_label_paths():
    rng = np.random.default_rng(1)
    lengths, transitions = np.array([3, 1, 4]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    found, pairs = marginals(scores, lengths, transitions)
    wanted, moved, at = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for length in lengths:
        paths = list(itertools.product(range(3), repeat=int(length)))
        weights = np.exp([sum(scores[at + t, y] for t, y in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for t, label in enumerate(path):
                wanted[at + t, label] += weight
            for a, b in zip(path, path[1:]):
                moved[a, b] += weight
        at += length
    assert np.allclose(found, wanted) and np.allclose(pairs, moved)


def test_gradients_equal_small_differences_of_the_loss():
    rng = np.random.default_rng(2)
    network = Network(4, 3, seed=1)
    network.w = {name: w.astype(np.float64) for name, w in network.w.items()}
    x, inside = rng.normal(size=(WINDOW, 5, 4)), np.arange(WINDOW)[:, None] < np.array([1, 4, 9, WINDOW, 20])
    target = np.array([0, 1, 1, 0, 1])

    def loss():
        logit, _ = network.forward(x, inside)
        return float(np.mean(np.log1p(np.exp(logit)) - target * logit))

    for name, gradient in network.gradients(x, inside, target).items():
        for place in rng.choice(gradient.size, min(4, gradient.size), replace=False):
            at, step = np.unravel_index(place, gradient.shape), 1e-3
            kept = network.w[name][at]
            network.w[name][at] = kept + step
            above = loss()
            network.w[name][at] = kept - step
            slope = (above - loss()) / (2 * step)
            network.w[name][at] = kept
            assert abs(slope - gradient[at]) < 1e-3, name


def test_word_hashes_do_not_depend_on_where_or_how_words_are_read(prose, monkeypatch):
    texts = [prose(400, 3), "x" * 900 + " " + prose(30, 4), "", " a  B\tc ", prose(400, 3)]
    whole = find_words(*text_bytes(pa.array(texts)))
    monkeypatch.setattr(text, "_SPAN", 1 << 6)
    parts = find_words(*text_bytes(pa.array(texts)))
    assert whole.hashes.tolist() == parts.hashes.tolist() and len(set(whole.hashes[:400].tolist())) == len({w.lower() for w in texts[0].split()})
    assert whole.hashes[whole.bounds[0] : whole.bounds[1]].tolist() == whole.hashes[whole.bounds[4] : whole.bounds[5]].tolist()


def test_long_words_are_cut_into_parts_that_cover_every_byte():
    texts = ["ninebytes", "fourteen-bytes and more", "日本語の文章には空白がない", ""]
    data, offsets = text_bytes(pa.array(texts))
    words = split_long(find_words(data, offsets))
    for row, value in enumerate(texts):
        steps = range(words.bounds[row], words.bounds[row + 1])
        grams = {data[i : i + 4].tobytes() for s in steps for i in range(words.starts[s], min(words.starts[s] + 6, words.ends[s]))}
        for word in value.encode().split():
            assert all(word[i : i + 4] in {g[: len(word[i : i + 4])] for g in grams} for i in range(len(word) - 3))


def test_a_toxic_phrase_is_found_inside_text_without_spaces(spark, documents):
    rng = random.Random(5)
    signs, phrase = [chr(0x4E00 + i) for i in range(300)], "龘靐齉爩"  # made-up text; the phrase stands for an insult

    def line(count, bad):
        plain = "".join(rng.choices(signs, k=count))
        cut = rng.randint(count // 3, 2 * count // 3)
        return plain[:cut] + phrase + plain[cut:] if bad else plain

    training = documents([(i, line(120, i % 2), None, None) for i in range(400)])
    labels = training.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    model = fit_toxicity(training, labels)
    fresh = documents([(i, line(400, i % 2), None, None) for i in range(100)] + [(100, None, None, None), (101, "", None, None)])
    scores = {r.doc_id: r.toxicity for r in score_toxicity(fresh, model).collect()}
    assert len(scores) == 102 and scores[100] == scores[101]
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(100)]) >= 0.9


def test_languages_are_told_apart_with_and_without_spaces(spark, documents):
    rng = random.Random(6)
    kinds = {"aa": "bdgkmn", "bb": "prstvz", "cc": [chr(0x3041 + i) for i in range(60)]}

    def make(lang, words):
        if lang == "cc":
            return "".join(rng.choices(kinds[lang], k=4 * words))
        return " ".join("".join(rng.choice(kinds[lang]) + rng.choice("aeiou") for _ in range(3)) for _ in range(words))

    rows = [(i, make(lang, 40), lang, None) for i, lang in enumerate(rng.choices(list(kinds), k=150))]
    model = fit_language(documents(rows), sequences=600)
    fresh = [(i, make(lang, 30), lang, None) for i, lang in enumerate(rng.choices(list(kinds), k=60))]
    odd = [(100, None, "aa", None), (101, "", "aa", None), (102, "12 34 !", "aa", None)]
    found = {r.doc_id: r.lang_pred for r in detect_language(documents(fresh + odd), model).collect()}
    assert all(found[i] == "und" for i in (100, 101, 102))
    assert np.mean([found[i] == lang for i, _, lang, _ in fresh]) >= 0.95
