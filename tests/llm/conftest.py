"""Small documents with nulls, empty and repeated rows, odd white space and columns that clash with results."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string, row int"
WORDS = "the river runs past old mills and quiet towns before it meets a wide grey sea"


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [
        None, "", " \n\t ", "42 17 !!", "One", WORDS, WORDS, WORDS.replace("grey", "green"), f"{WORDS}\n{WORDS}.\nAnother line of its own here",
        "längere Wörter über Flüsse 漢字 🙂 é", "x" * 5000, (WORDS + "\n") * 400,
    ]
    rows = [(i, t, "en" if t and i % 3 else None, [None, "a", "b"][i % 3], None, 1, "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, 3, 2, None, 1)], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
