"""The parts of the language and quality models against plain enumeration."""

import re
from itertools import product

import numpy as np

from tabflow.llm import languages
from tabflow.llm.languages import ngram_presence
from tabflow.llm.quality import FEATURES, QualityModel, good_lines


def ngrams(text):
    spaced = " " + re.sub(r"[^a-zà-ÿ]+", " ", text.lower()) + " "
    return {spaced[i : i + n] for n in languages._ORDERS for i in range(len(spaced) - n + 1)}


def test_kernel_counts_shared_ngrams():
    texts = ["The river, 42 and THE stone", "Là où le fleuve passe", "the stone - and a river\nof words", "x"]
    for a, b in product(texts, texts):
        shared = np.count_nonzero(ngram_presence(a) & ngram_presence(b))
        want = len(ngrams(a) & ngrams(b))
        assert abs(shared - want) <= 1  # two n-grams may share a slot


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(7)
    width = 3 * len(FEATURES)
    model = QualityModel(rng.normal(size=width), np.ones(width) * 2, rng.normal(size=width + 1), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 6, 8, 15])
    features = rng.normal(size=(15, width))
    favour = (features - model.center) / model.scale @ model.weights[:-1] + model.weights[-1]
    want = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        good, total = np.zeros(stop - start), 0.0
        for labels in product((0, 1), repeat=int(stop - start)):
            score = sum(favour[start + i] * (y - 0.5) for i, y in enumerate(labels))
            score += sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
            good += np.exp(score) * np.array(labels)
            total += np.exp(score)
        want += list(good / total)
    assert np.allclose(good_lines(model, features, offsets), want)
