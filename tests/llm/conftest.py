import random
import re

import pytest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, row string, size int, component string, line string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def prose(seed, count, line=12):
    """Made-up text of `count` words, with a line break now and then."""
    pick = random.Random(seed)
    return "".join(f"w{pick.randrange(3000)}" + ("\n" if i % line == line - 1 else " ") for i in range(count))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: null, empty and blank texts, null and repeated ids, whole repeats, near copies and a long text."""
    base = prose(1, 200)
    near = base.split(" ")
    near[50] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (None, base), (None, None), (7, "Two words"),
            (7, prose(2, 60)), (8, prose(3, 60)), (8, prose(3, 60)), (9, prose(4, 20_000)), (10, "two WORDS"), (11, "É\x1fü " * 30), (12, prose(2, 60) + prose(5, 80))]
    return [(i, t, s, "r", 1, "c", "l", "s") for (i, t), s in zip(rows, ["a", "b", None, "c"] * 4)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
