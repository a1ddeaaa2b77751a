"""Conversation repair against all possible edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from jobpulse.llm.conversation_repair import COMPLETE, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def outcome(rows, edits):
    """(cost, role initials) of an edit string over row letters, or None if it does not fit them."""
    rows, cost, roles = iter(rows), 0, ""
    for edit in edits:
        expected = {"": "u", "s": "u", "u": "a", "a": "u"}.get(roles[-1:], "?")
        if edit == "I":
            cost, roles = cost + 5, roles + expected
            continue
        row = next(rows, None)
        if row is None or (row == "x" and edit != "D"):
            return None
        cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (row.isupper() and edit != "D")
        roles += {"K": row.lower(), "R": expected, "D": ""}[edit]
    return None if next(rows, None) or not re.fullmatch("(s?(ua)+)?", roles) else (cost, roles)


def test_cheapest_edits_like_trying_all():
    draw = random.Random(5)
    for _ in range(60):
        rows = "".join(draw.choice("suaoxUAS") for _ in range(draw.randrange(5)))
        tried = ("".join(e) for n in range(len(rows) + 3) for e in itertools.product("DIKR", repeat=n))
        best = min((outcome(rows, edits)[0], edits) for edits in tried if outcome(rows, edits))
        assert cheapest_edits(rows, "", COMPLETE) == best, rows


def repaired(spark, rows):
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_faults_and_repaired_text(spark):
    # Invented chat turns: a copy, an empty turn, a wrong role, a cut-off answer and lost messages.
    got = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "user", "So."),
        (2, 0, "user", "Hello."), (2, 1, "assistant", " \t\n"), (3, 0, None, None), (3, 9, None, None),
        (4, None, "user", "First!"), (4, 0, "assistant", "cut"), (5, None, " ", " "), (5, None, None, "?"),
        (None, 1, "user", "left out")])
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert tuple(got[1])[1:8] == (2, 0, 1, 0, 2, 3, "KKDR")
    text = "system:Be brief.\nuser:Why?\nassistant:So."
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 0, 4, "DD")
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[4])[1:8] == (0, 0, 0, 1, 0, 4, "DD")
    assert tuple(got[5])[1:8] == (0, 1, 0, 0, 1, 4, "DD")


@pytest.mark.parametrize("n", [64, 65, 300])
def test_long_conversations_like_one_search(spark, n):
    draw = random.Random(n)
    rows = [(7, i, draw.choice(["user", "assistant", "system", "tool"]), f"made-up turn {i}{draw.choice('..,?')}")
            for i in range(n)]
    letters = "".join((role[0] if role != "tool" else "o") if text[-1] in ".?" else
                      (role[0] if role != "tool" else "o").upper() for _, _, role, text in rows)
    got = repaired(spark, rows)[7]
    assert (got.cost, got.audit) == cheapest_edits(letters, "", COMPLETE)


def test_empty_table(spark):
    assert repaired(spark, []) == {}
