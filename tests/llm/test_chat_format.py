"""Formatting, reading back and loss spans on made-up conversations."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from leakproof.llm.chat_format import digest_conversations, format_conversations, marked_turns, read_turns, render, unescape

PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "\n", "a", "b", "é", "<|im_start|>", "n"]), max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.one_of(st.just("assistant"), st.just("user"), PIECES), PIECES), max_size=6)


@given(TURNS)
def test_any_turns_come_back_and_loss_is_the_trained_texts(turns):
    text, spans, rewrites = render(turns, marked_turns)
    assert text == marked_turns(turns) and not rewrites
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_a_template_that_rewrites_history_is_found():
    only_last = lambda turns: "".join(f"{r}:{t if k == len(turns) - 1 else ''};" for k, (r, t) in enumerate(turns))
    assert render([("user", "hello"), ("assistant", "hi")], only_last) == ("user:;assistant:hi;", [], True)


def test_odd_rows(spark):
    rows = [
        (1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (None, 1, None, "x"), (None, None, "user", None),
        (2, 1, "assistant", ""), (3, 1, "assistant", "long " * 50_000),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    got = {r["conv_id"]: r for r in digest_conversations(format_conversations(docs.repartition(3))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:5] == (3, sha("user\na\nassistant\nb\nassistant\nb\n"), 2, sha("bb"))
    assert got[None][1:5] == (2, sha("user\n\n\nx\n"), 0, sha(""))
    assert got[2][1:5] == (1, sha("assistant\n\n"), 0, sha(""))
    assert got[3][3] == 250_000 and len(got) == 4
    assert digest_conversations(format_conversations(docs.limit(0))).count() == 0


def test_marks_may_depend_on_the_turn():
    numbered = lambda turns: "".join(f"{k}:{text};" for k, (_, text) in enumerate(turns))
    turns = [("assistant", f"t{k}") for k in range(12)]
    text, spans, _ = render(turns, numbered)
    assert [text[a:b] for a, b in spans] == [t for _, t in turns]
    first_is_special = lambda turns: "".join(f"{'' if k == 0 else '<' + role + '>'}{text}" for k, (role, text) in enumerate(turns))
    text, spans, _ = render([("assistant", "hi"), ("assistant", "bye")], first_is_special)
    assert [text[a:b] for a, b in spans] == ["hi", "bye"]
