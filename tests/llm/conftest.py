"""Small made-up texts for the training-data operators."""

import random

import pytest

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so ta te ti to".split()


@pytest.fixture(scope="session")
def prose():
    """Invented sentences of a given number of words, the same for the same seed."""

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    return make
