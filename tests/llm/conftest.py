"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = ("river stone amber cloud winter garden silver paper mountain candle harbour meadow "
         "lantern copper velvet thunder orchard window bridge feather").split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words with a line break now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(40)) + rng.choice("   \n") for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Missing, empty, blank, short, very long, repeated and nearly repeated texts."""
    base, shared = prose(1, 120), prose(2, 30)
    near = base.replace("river", "lake", 1)
    return [None, "", " \n\t", "one", "One two", "naïve café — 漢字 ½", base, base, near, base.upper(),
            prose(3, 60) + shared + prose(4, 60), shared + prose(5, 80), prose(6, 4000),
            "same words again " * 60, "a" * 3000, prose(7, 25) + "\n" + prose(7, 25),
            "<|endoftext|> ends  here\r\n\tand 's not   there   x"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with ids, a NULL id, a repeated row, and columns whose names operators also use."""
    rows = [(i, t, "src", i) for i, t in enumerate(odd_texts)] + [(None, "no id here at all", None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
    return frame.withColumns({"score": frame.n_words, "verdict": frame.text, "starts": frame.text,
                              "item_ids": frame.text, "a": frame.doc_id, "b": frame.doc_id}).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    """The same columns without rows."""
    return odd_docs.limit(0)
