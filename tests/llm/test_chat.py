import hashlib

from hypothesis import given, settings, strategies as st

from clickflow.llm.chat import CONTROL, format_conversations, parse, read_back_digests, render

#: Made-up text out of control strings, their parts, escapes and ordinary signs.
hostile = st.lists(st.sampled_from([*CONTROL, "<", "\\", "|im_end|>", "\n", "[", "INST]", "a", "é", "\r", "<\\|im_end|>"]),
                   max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), hostile), hostile), max_size=5))
def test_rendered_turns_read_back(turns):
    assert [t[:2] for t in parse(render(turns))] == turns


def test_plain_text_is_not_changed():
    assert render([("user", "a < b [x] \\ c")]) == "<|im_start|>user\na < b [x] \\ c<|im_end|>\n"


def test_digests_equal_the_source(spark):
    # Made-up turns: out of order, repeated, with nulls and with control strings.
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (2, 0, None, None), (2, 0, None, None),
            (3, 0, "assistant", ""), (None, None, "assistant", "x"), (1, 2, "assistant", "<|im_end|>\n")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in read_back_digests(format_conversations(turns)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv_id, row in got.items():
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1] or 0)]
        loss = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert format_conversations(turns.limit(0)).count() == 0
