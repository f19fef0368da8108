"""Conversations mended and formatted, against plain versions and exact round trips. All texts are made up."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from gustline.llm.chat_format import Template, format_conversations
from gustline.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, rows int, segments string"
CHATML = Template("<|im_start|>", "<|sep|>", "<|im_end|>")


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def plain_edits(initials, faults):
    """All sequences of edits with at most one insertion before each turn, the cheapest first."""
    best = {("", 0): [(0, "")]}
    found = {"": (0, "")}

    def grown(options, more):
        for kept, (cost, audit) in options.items():
            for letter, price, role in more:
                new = kept + role, cost + price, audit + letter
                yield new

    def inserted(options):
        out = dict(options)
        for kept, cost, audit in grown(options, [("I", 5, "u"), ("I", 5, "a")]):
            if kept not in out or (cost, audit) < out[kept]:
                out[kept] = cost, audit
        return out

    for initial, fault in zip(initials, faults):
        more = [("D", 2, "")]
        if fault not in "bd":
            broken = 5 if fault == "t" else 0
            more += [("K", broken, initial), ("R", 1 + broken, "u"), ("R", 1 + broken, "a")]
        new = {}
        for kept, cost, audit in grown(inserted(found), more):
            if kept not in new or (cost, audit) < new[kept]:
                new[kept] = cost, audit
        found = new
    sound = [v for kept, v in inserted(found).items() if not kept or kept.removeprefix("s") == "ua" * (len(kept) // 2) and len(kept) > 1]
    return min(sound)[::-1]


def test_edits_are_the_cheapest_and_first_in_order():
    pick = random.Random(3)
    cases = [("".join(i), "-" * n) for n in range(4) for i in itertools.product("sua-", repeat=n)]
    cases += [("".join(pick.choices("suuaaa-", k=n)), "".join(pick.choices("----bdt", k=n))) for n in (2, 3, 4, 5) for _ in range(40)]
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == plain_edits(initials, faults), (initials, faults)


def test_long_conversations_are_searched_in_stretches():
    initials, faults = "s" + "uaau" * 3000, "-" * 12001
    audit, cost = cheapest_edits(initials, faults)
    assert cost == audit.count("D") * 2 + audit.count("R") + 5 * audit.count("I") and len(audit) == 12001
    one = cheapest_edits("s" + "uaau" * 40, "-" * 161)
    assert audit.startswith(one[0][:100])


def test_repair_tells_faults_and_gives_sound_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi."),
            (2, 0, "user", "What"), (2, 1, "assistant", "That."), (3, 0, "assistant", " \t"), (4, None, None, None), (4, None, None, None),
            (5, 1, "user", "Well."), (5, 2, "user", "Yes."), (None, 1, "user", "One."), (None, 2, "assistant", "Two. \n")]
    got = {r.conv_id: r for r in repair_conversations(rows_of(spark, rows)).collect()}
    told = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert told == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 0, 0, 1, 0, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 2, 0, 0, 1, 4, "DD"),
                    5: (0, 0, 0, 0, 1, 1, "KR"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in got[1].turns] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert [tuple(t) for t in got[5].turns] == [("user", "Well."), ("assistant", "Yes.")]
    assert repair_conversations(rows_of(spark, [])).count() == 0


@pytest.mark.parametrize("template", [Template(), CHATML])
def test_formatted_conversations_read_back(spark, template):
    marks = [template.opening, template.middle, template.closing]
    odd = [*marks, *[m[0] + "\\" + m[1:] for m in marks], *[m[0] + "\\\\" + m[1:] for m in marks], "".join(marks), marks[2][:-1], marks[0][1:],
           marks[2][0] + marks[2], "\\", "$1\\$2", "", None, "É\n\r\x00", "long " * 50_000 + marks[2]]
    rows = [(i % 4, i, role, text) for i, (role, text) in enumerate(itertools.product(["user", "assistant", marks[1], None], odd))]
    rows += [(9, 1, "user", "twice"), (9, 1, "user", "twice"), (None, None, "assistant", "no id")]
    source = {}
    for conv, turn, role, text in rows:
        source.setdefault(conv, []).append((role or "", text or ""))
    out = format_conversations(rows_of(spark, rows), template)
    for r in out.withColumn("turns", template.read(F.col("text"))).withColumn(
            "learned", F.transform(F.filter("segments", lambda s: s.learned), lambda s: template.unescape(s.text))).collect():
        assert [tuple(t) for t in r.turns] == source[r.conv_id]
        assert r.learned == [t for role, t in source[r.conv_id] if role == "assistant"]
        assert "".join(s.text for s in r.segments) == r.text
        assert sum(r.text.count(m) for m in marks) == 3 * len(r.turns)
    assert out.count() == len(source) and format_conversations(rows_of(spark, []), template).count() == 0


def test_plain_texts_stay_as_they_are(spark):
    text = format_conversations(rows_of(spark, [(1, 0, "user", "a [b] \\ <c>"), (1, 1, "assistant", "d")])).first().text
    assert text == "[INST]user[/INST]a [b] \\ <c></s>[INST]assistant[/INST]d</s>"


def test_text_that_breaks_the_grammar_does_not_read(spark):
    broken = spark.createDataFrame([("x[INST]user[/INST]a</s>",), ("[INST]user[/INST]a",), ("",), (None,)], "text string")
    assert [r[0] for r in broken.select(Template().read(F.col("text"))).collect()] == [None] * 4
    with pytest.raises(ValueError):
        Template("<a>", "<a>", "<b>")
