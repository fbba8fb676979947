import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, id long"


def made_up_documents():
    """Texts of invented words for the tests: near and exact copies, shared lines, and odd rows.

    The columns ``row`` and ``id`` have names that the library uses itself.
    """
    rand = random.Random(3)
    word = lambda: "".join(rand.choice("abcdeéß") for _ in range(rand.randint(2, 5)))
    texts = []
    for i in range(60):
        texts.append("\n".join(" ".join(word() for _ in range(rand.randint(3, 12))) for _ in range(rand.randint(1, 12))))
    for i in range(40):  # near copies with one to six changed words
        words = texts[i % 20].split(" ")
        for _ in range(rand.randint(1, 6)):
            words[rand.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [texts[5]] * 20 + [texts[7].upper()]
    texts += [t + "\n  A line that many documents SHARE\t" for t in texts[20:40]]
    texts += [None, "", " \n ", "one", "two words", "\x1c!\x1c! a\x0bb", "x" * 70000, "ab cd ef " * 9000, "\n\n\n", "short\nshort"]
    rows = [(3 * i, text, ["a", "b", None][min(2, i % 7)], "row", i) for i, text in enumerate(texts)]
    return rows + [rows[4], (None, "a text without a number", "a", None, None)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
