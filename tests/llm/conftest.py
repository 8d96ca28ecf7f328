"""Small document tables for the corpus operators, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, Text_Size int, line string, rank int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A document table from (doc_id, text, source) rows; its other columns have names the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, s, 7, "x", None) for i, t, s in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: copies, near copies, empty, null, unspaced and long ones, shared lines."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ漢", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(6) + " shared by some documents" for _ in range(6)]
    rows = []
    for i in range(0, 240, 3):
        text = prose(rng.choice([1, 2, 3, 10, 60, 150]))
        if i % 2:
            text = text + "\n" + rng.choice(shared) + "\n\n \t" + rng.choice(shared).upper() + " \n" + prose(5)
        rows.append((i, text, rng.choice(["a", "b", "", None, "Z"])))
    for i, j in ((1, 3), (2, 3), (4, 9), (301, 6)):
        rows.append((i, rows[j][1].replace(" ", " \n "), "a"))
    base = prose(900)
    rows += [(500 + i, base[:-3] + "abcdefghijklmnopqrstuvwxyz"[i] * 3, "hot") for i in range(20)]
    rows += [(600, "", "a"), (601, None, None), (602, " \n\t", "a"), (603, "x" * 5000, "a"), (604, "\n".join(shared * 400), "a"), (605, "\n", "b")]
    return rows
