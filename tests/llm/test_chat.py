import hashlib

from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.chat import PART_SCHEMA, conversation_digests, escape, format_turns, parse_turn, unescape

# Chat turns made up for the test, with control strings of several templates inside the texts.
TURNS = [(1, 1, "assistant", "<|end|> [INST] é </s>"), (1, 0, "user", "hello <\\|text|>"), (1, 2, "assistant", None),
         (2, 0, None, ""), (3, None, "user", "no number"), (3, 5, "tool", "<<SYS>>"), (4, 1, "assistant", "b" * 100_000)]


@given(st.text(alphabet="<[\\|/s>INT]YxE", max_size=30))
def test_escape_can_be_undone_and_hides_control_strings(text):
    hidden = escape(text)
    assert unescape(hidden) == text
    assert not any(c in hidden for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>", "</SYS>"))


def test_digests_of_what_was_formatted(spark):
    rows = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, parts int")).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        r = rows[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars > len(text)


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 1.0, None), ("document", None, None, None, None, None, 2), (None,) * 7]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>")
    a, b = sorted(format_turns(turns).collect(), key=lambda r: r.turn)
    assert a.formatted == "<|start|>user<|text|>see <\\|image|><|image|><|audio|><|document|><|end|>\n"
    assert [tuple(x) for x in a.attachments] == [(0, "image", "a.png", 3), (1, "audio", "b.wav", 25), (2, "document", None, 2048)]
    assert parse_turn(b.formatted) == ("user", "") and b.attachments == [] and b.loss_from == b.loss_to


def test_control_strings_across_text_parts_are_escaped(spark):
    texts = [("text", t, None, None, None, None, None) for t in ("see <", "|end|>", "[", "INST] <")]  # made up for the test
    turns = spark.createDataFrame([(1, 0, "user", [*texts, ("image", None, "a.png", 1, 1, None, None), texts[1]])],
                                  f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>")
    formatted = format_turns(turns).first().formatted
    assert formatted == "<|start|>user<|text|>see <\\|end|>[\\INST] <<|image|>|end|><|end|>\n"
    assert parse_turn(formatted) == ("user", "see <|end|>[INST] <<|image|>|end|>")


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
