import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _block int, row long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: NULLs, blanks, repeated rows, a long
    text, and columns named like the operators' own."""
    text = "The cat sat on the mat and looked at the dog in the garden of the house."
    rows = [(1, text), (2, text), (2, text), (3, " \n\t"), (4, ""), (5, None), (None, text + " Again."), (None, None),
            (None, None), (6, "word " * 30_000), (7, "é" * 5_000), (8, text.replace(" ", "  "))]
    return spark.createDataFrame([(i, t, None, "ab"[n % 2] if n % 5 else None, 0, "x", 1, 2)
                                  for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
