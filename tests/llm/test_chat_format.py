"""Formatted conversations read back; all turns are made up for the test."""

import random

import pytest

from monthwise.llm.chat_format import PART_TURNS, format_conversations, marked_turns, read_turns, unmarked

PIECES = ["\\", "### ", "</turn>", "\n", "#", ": ", "user", "é", "<", "/", "turn>", "", "\\### assistant: x</turn>\n", "x" * 50]


def _turns(seed, size):
    draw = random.Random(seed)
    return [(draw.choice(["user", "assistant", "system", "a:b\\"]), "".join(draw.choices(PIECES, k=6))) for _ in range(size)]


def _frame(spark, conversations):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(5)


def _parts(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.position)):
        out.setdefault(r.conv_id, []).append(r)
    return out


def test_marks_in_texts_are_given_back():
    for seed in range(300):
        turns = _turns(seed, 5)
        assert read_turns(marked_turns(turns)) == turns


def test_parts_add_up_to_the_whole_and_hold_the_learned_texts(spark):
    conversations = {n: _turns(n, 1 + n % 8) for n in range(40)} | {50: _turns(50, 2 * PART_TURNS + 1), 51: _turns(51, 10 * PART_TURNS)}
    found = _parts(format_conversations(_frame(spark, conversations)))
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        assert [r.position for r in found[conv]] == list(range(len(turns)))
        assert "".join(r.formatted for r in found[conv]) == marked_turns(turns) and all(r.steady for r in found[conv])
        learned = [unmarked(r.formatted[r.loss_start : r.loss_end]) for r in found[conv] if r.loss_start is not None]
        assert learned == [text for role, text in turns if role == "assistant"]


def _forgetful(turns):
    """Shows the texts of the last turn only, as templates do that drop earlier reasoning."""
    return "".join(f"[{role}]" for role, _ in turns[:-1]) + "".join(f"[{role}]{text}" for role, text in turns[-1:])


def _numbering(turns):
    return "".join(f"{n}. {text}\n" for n, (_, text) in enumerate(turns))


@pytest.mark.parametrize("template, size, steady", [(_forgetful, 3, [True, False, False]), (_numbering, 3, [True] * 3)])
def test_templates_that_rewrite_history_are_found(spark, template, size, steady):
    found = _parts(format_conversations(_frame(spark, {1: [("assistant", f"t{n}") for n in range(size)]}), template))
    assert [r.steady for r in found[1]] == steady
    assert all((r.loss_start is None) != r.steady for r in found[1])


def test_templates_that_look_far_back_are_found(spark):
    found = _parts(format_conversations(_frame(spark, {1: [("user", "t")] * 3 * PART_TURNS}), _numbering))
    assert [r.position for r in found[1] if not r.steady] == [PART_TURNS, 2 * PART_TURNS]


def test_a_turn_does_not_depend_on_how_many_follow(spark):
    sizes = [PART_TURNS + 8, 2 * PART_TURNS, 2 * PART_TURNS + 1]
    found = _parts(format_conversations(_frame(spark, {n: [("assistant", "t")] * n for n in sizes}), _numbering))
    shown = [[tuple(r)[1:] for r in found[n]] for n in sizes]
    assert shown[0] == shown[1][: sizes[0]] and shown[1] == shown[2][: sizes[1]]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "b"), (None, 1, "assistant", ""), (1, 0, "assistant", "long " * 99_999)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = format_conversations(df).orderBy("conv_id", "position").collect()
    assert [read_turns(r.formatted) for r in found] == [
        [("assistant", "")], [("assistant", "long " * 99_999)], [("user", "b")], [("user", "b")], [("", "")]
    ]
    assert (found[0].loss_start, found[0].loss_end) == (15, 15)
    assert format_conversations(df.limit(0)).count() == 0
