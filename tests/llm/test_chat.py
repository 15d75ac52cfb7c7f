"""Chat formatting: exact round trip, loss flags, turn order, odd rows.  All chats here are made up."""

import random

from pyspark.sql import functions as F

from paystar.llm.chat import format_chats, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def formatted(spark, rows):
    out = format_chats(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    out = out.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    return {r.conv_id: r for r in out.collect()}


def test_round_trip_of_forged_markers(spark):
    pick = random.Random(3)
    pieces = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "assistant", "$1", " ", "é", "<\\|", ">"]
    rows = [(c, t, ("user", "assistant")[t % 2], "".join(pick.choices(pieces, k=pick.randint(0, 12))))
            for c in range(300) for t in range(4)]
    got = formatted(spark, rows)
    for c in range(300):
        mine = [(r[2], r[3]) for r in rows if r[0] == c]
        assert [(t.role, t.text) for t in got[c].turns] == mine
        assert got[c].learned == "".join(text for role, text in mine if role == "assistant")
        assert got[c].valid and got[c].n_accepted == 4


def test_turn_order(spark):
    got = formatted(spark, [
        (1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"),
        (2, 0, "assistant", "a"), (2, 1, "user", "b"),
        (3, 0, "user", "a"), (3, 0, "user", "a"), (3, 1, "assistant", "b"),
        (4, None, None, None), (4, 1, "two\nlines <|im_end|>", None), (5, 0, "user", "only")])
    assert {c: (r.valid, r.n_accepted, r.n_turns) for c, r in got.items()} == {
        1: (True, 3, 3), 2: (False, 0, 2), 3: (False, 1, 3), 4: (False, 0, 2), 5: (False, 1, 1)}
    assert [(t.role, t.text) for t in got[4].turns] == [("", ""), ("two\nlines <|im_end|>", "")]
    assert got[1].formatted.startswith("<|im_start|>system\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n")


def test_empty_table(spark):
    assert formatted(spark, []) == {}
