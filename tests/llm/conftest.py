"""Made-up documents that each operator must take: nulls, empty and long texts, repeats."""

import pytest

WORDS = "the quick brown fox jumps over lazy dogs while seven wizards brew strong coffee near quiet harbours".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose that differs from seed to seed."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str(seed % 3) * (i % 11 == 0) for i in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with clashing extra columns, null ids and texts, a very long text and whole repeats."""
    rows = [(i, prose(i, 60 + i), "en", f"s{i % 3}", 0, 0.5, "x") for i in range(1, 9)]
    rows += [(20, None, None, None, None, None, None), (21, "", "en", "s1", 0, 0.1, "x"), (22, " \n\t ", "en", "s1", 3, 0.1, "x")]
    rows += [(23, prose(3, 63), "en", "s2", 0, 0.2, "x"), (None, prose(4, 64), "en", "s2", 0, 0.2, "x")]
    rows += [(24, prose(24, 40_000), "fr", "s2", 0, 0.2, "x"), rows[0], rows[0]]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score double, digest string"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
