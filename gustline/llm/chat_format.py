"""Conversations as one text each, with marks between turns, from which the turns can be read back.

A turn is written as opening mark, role, middle mark, text, closing mark.  A text
that holds a mark itself would end its turn early or fake another one.  So every
turn is written as it stands, read back and compared; where the turn that comes
back differs, its marks are escaped, and it is read and compared again.

An escaped mark has a backslash after its first character.  Where such backslashes
stand in the source already, one more is added, so unescaping always restores it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The marks around a turn's role and text, of two characters or more each."""

    opening: str = "[INST]"
    middle: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self):
        marks = (self.opening, self.middle, self.closing)
        if len(set(marks)) < 3 or any(len(m) < 2 or "\\" in m for m in marks):
            raise ValueError("a template needs three different marks of two characters or more, without backslashes")

    def _any(self, part: slice) -> str:
        return "|".join(re.escape(m[part]) for m in (self.opening, self.middle, self.closing))

    def write(self, role: Column, text: Column) -> Column:
        return F.concat(F.lit(self.opening), role, F.lit(self.middle), text, F.lit(self.closing))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._any(slice(1))})(\\*)({self._any(slice(1, None))})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._any(slice(1))})\\(\\*)({self._any(slice(1, None))})", "$1$2$3")

    def read(self, written: Column) -> Column:
        """The turns (role, text) of a written conversation; null if it does not follow the grammar."""
        def turns_of(parts: Column) -> Column:
            places = F.sequence(F.lit(1), F.size(parts) - 1, F.lit(3))
            turns = F.transform(places, lambda i: F.struct(
                self.unescape(F.get(parts, i)).alias("role"), self.unescape(F.get(parts, i + 1)).alias("text")))
            between = F.filter(parts, lambda _, i: i % 3 == 0)
            return F.when((F.size(parts) > 1) & (F.size(parts) % 3 == 1) & (F.array_max(between) == ""), turns)

        # An argument of transform is split once; an expression named in its function would be for every turn.
        return F.get(F.transform(F.array(F.split(written, self._any(slice(None)), -1)), turns_of), F.lit(0))

    def fit(self, role: Column, text: Column) -> Column:
        """The turn (role, text) with as much escaped as it takes to read it back unchanged."""
        source = F.array(F.struct(role.alias("role"), text.alias("text")))
        fitted = F.raise_error(F.lit("a turn cannot be written so that it reads back unchanged"))
        for r, t in ((self.escape(role), self.escape(text)), (role, self.escape(text)), (role, text)):
            same = self.read(self.write(r, t)).eqNullSafe(source)
            fitted = F.when(same, F.struct(r.alias("role"), t.alias("text"))).otherwise(fitted)
        return fitted


def format_conversations(conversations: DataFrame, template: Template = Template(), learned=("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, text, and the segments that make up text.

    conversations has conv_id, turn, role and text; other columns are left out.
    segments holds (text, learned) in order: a model is trained on those marked
    learned, the texts of the `learned` roles.  Turns follow each other by turn, null
    first, then by role and text; repeated rows are repeated turns, null roles and
    texts are empty ones, and rows without conv_id make one conversation.  An empty
    table gives no rows.  A conversation must fit in one row (two gigabytes).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", F.col("role").isin(*learned).alias("learned"), template.fit(role, text).alias("said"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "said", F.coalesce("learned", F.lit(False)).alias("learned")))).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), t.said.role, F.lit(template.middle)), F.lit(False)),
        segment(t.said.text, t.learned),
        segment(F.lit(template.closing), F.lit(False)))))
    return rows.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("text"), "segments")
