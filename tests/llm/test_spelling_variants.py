"""Words one letter apart, against all pairs compared letter by letter. All texts are made up."""

import random
import re
from collections import Counter

from gustline.llm.spelling_variants import near_words, spelling_variants

from .conftest import LOWER


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}


def test_equals_all_pairs(spark):
    pick = random.Random(5)
    stems = ["".join(pick.choices("aeinorstüß", k=pick.randint(4, 9))) for _ in range(60)]
    texts = []
    for stem in stems:
        for _ in range(6):
            at, letter = pick.randrange(len(stem)), pick.choice("aeixé÷")
            changed = pick.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            texts.append(" ".join([changed.capitalize()] * pick.randint(1, 9) + [stem] * pick.randint(0, 12)))
    texts += [None, "", "ŐŐŐŐŐŐ 12345", "letters letters LETTERS", "lettres " * 40, "letter-letter letter",
              "colour " * 30 + "color " * 14 + "colr " * 3 + "colar " * 6 + "colaar " * 3] + texts[:20]
    rows = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = plain_variants(texts)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert ("colaar", "colar", "colour", 3, 1, 6) in expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_signatures_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([("letter", 9), ("letters", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    near.collect()
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
