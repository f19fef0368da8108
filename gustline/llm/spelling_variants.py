"""Words that differ by one letter, and the commoner spelling that each rare one stands for.

One letter inserted, deleted or replaced changes a word's multiset of letters, seen
as a binary vector (letter, how many so far), in two places at most.  The letters are
dealt to four parts; two changed places leave at least two parts alone.  So each word
gets a signature for every choice of two parts, of their letters alone, and words one
letter apart share one.  The edit also leaves the first or the last half of the word as
it is, which therefore belongs to the signature and keeps words with common letters
apart.  Words that share a signature are compared letter by letter.

Spark judges a table of signatures by the size of the words it is made from, which is
a small part of it, so every join asks for a merge join: none sends a table that grows
with the words to the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.session import cut_lineage

PARTS = 4
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts; words are unbroken Latin letters with A-Z lowered."""
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    spelled = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _dealt_letters(words: DataFrame) -> list[str]:
    """The alphabet in PARTS parts, the commonest letters spread over all of them."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    ranked = [r.letter for r in sorted(letters.collect(), key=lambda r: (-r["count"], r.letter))]
    return ["".join(ranked[k::PARTS]) for k in range(PARTS)]


def _signatures(parts: list[str], shorter: Column) -> Column:
    """A word's signatures for the words one letter away of which the shorter has length `shorter`."""
    word, letters = F.col("word"), F.array_join(F.array_sort(F.split("word", "")), "")
    half = F.floor(shorter / 2).cast("int")
    halves = F.substring(word, F.lit(1), half), F.right(word, shorter - half)
    return F.array(*[
        F.xxhash64(F.lit(k), F.lit(side), shorter, kept, F.translate(letters, "".join(left_out), ""))
        for k, left_out in enumerate(combinations(parts, 2)) for side, kept in enumerate(halves)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of words one letter apart, in both directions."""
    parts = _dealt_letters(words)
    length = F.char_length("word")

    def signed(shorter: Column, names: tuple[str, str]) -> DataFrame:
        return words.select(F.explode(_signatures(parts, shorter)).alias("signature"), *[F.col(c).alias(a) for c, a in zip(("word", "n"), names)])

    own, longer = signed(length, ("near", "near_n")), signed(length - 1, ("near", "near_n"))
    others = own.withColumn("longer", F.lit(False)).unionByName(longer.withColumn("longer", F.lit(True)))
    met = signed(length, ("word", "n")).join(others.hint("merge"), "signature").filter(F.col("longer") | (F.col("word") < F.col("near")))
    pairs = met.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the form that has no form itself.

    Each pass doubles how far every word has got.
    """
    while True:
        further = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        moved = cut_lineage(forms.join(further.hint("merge"), "form", "left").select("word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "forms")
        forms = moved.select("word", "form")
        if moved.filter("moved").isEmpty():
            return forms.withColumnRenamed("form", "root")


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: float = 2) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words have least_length letters and occur least_count times or more, n times in
    all texts.  n_near counts the words one letter away.  form is the commonest of them
    (the first in code-point order of several), if it is least_ratio times as common
    as the word; form_n is its n.  root is where the forms lead to, the word itself if
    it has none.

    documents has text; other columns are left out.  Null and empty texts have no
    words, repeated rows count again, and an empty table gives no rows.
    """
    if least_ratio <= 1:
        raise ValueError("least_ratio must be over 1, or forms could lead in circles")
    words = cut_lineage(count_words(documents).filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = F.min_by("near", F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("form"), F.max("near_n").alias("form_n"))
    found = words.join(near.hint("merge"), "word", "left")
    common = F.coalesce(F.col("form_n") >= least_ratio * F.col("n"), F.lit(False))
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     *[F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    roots = _last_forms(found.filter("form IS NOT NULL").select("word", "form"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
