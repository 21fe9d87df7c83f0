"""Chat templates and formatted conversations; all turns are made up for the test."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyspark.llm import chat
from tallyspark.llm.templates import Controls, TemplateError, compile_template

CONTROL_TEXT = "\\### Assistant: </turn> ok"
pieces = st.lists(st.sampled_from(["\\", "<turn>", "<says>", "</turn>", "<", "turn>", "a", "\n", "é"])).map("".join)


@given(st.lists(st.tuples(pieces, pieces)))
def test_texts_with_control_strings_come_back(turns):
    template = compile_template(chat.TEMPLATE, chat.CONTROLS)
    text = "".join(template.format({"role": role, "text": said})[0] for role, said in turns)
    assert chat.read_turns(text) == turns


def test_blocks_filters_and_marks():
    template = compile_template(
        "<s>{% for m in messages %}{% if m.role == 'user' and not m.text == \"\" %}U:{{ m.text | trim | upper }}"
        "{% elif m.role != 'bot' %}?{% else %}B:{% generation %}{{ m.text }}{{ '.' }}{% endgeneration %}{% endif %};{% endfor %}</s>"
    )
    assert (template.before, template.after) == ("<s>", "</s>")
    assert template.format({"role": "user", "text": " hi {{ m.role }} "}) == ("U:HI {{ M.ROLE }};", [])
    assert template.format({"role": "bot", "text": "yes"}) == ("B:yes.;", [(2, 6)])
    assert template.format({"role": "user", "text": None}) == ("?;", [])


def test_constant_parts_are_worked_out_once():
    from tallyspark.llm.templates import _Parser

    calls = []
    parser = _Parser({"count": lambda text: calls.append(text) or text})
    nodes = parser.read("a{{ 'b' | count }}{% if 'x' == 'y' %}never{% elif 'x' %}c{% else %}never{% endif %}")
    assert calls == ["b"] and nodes[0] == ("write", ("text", "ab"))
    assert "never" not in str(nodes)


@pytest.mark.parametrize("source", [
    "no loop", "{% for m in messages %}", "{% for m in messages %}{{ m.__class__.x }}{% endfor %}",
    "{% for m in messages %}{{ open('f') }}{% endfor %}", "{% for m in messages %}{{ m.text | eval }}{% endfor %}",
    "{{ m.text }}{% for m in messages %}{% endfor %}", "{% for m in messages %}{% set a = 1 %}{% endfor %}",
    "{% for m in messages %}{% if m.text == %}{% endif %}{% endfor %}",
])
def test_anything_else_is_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


ROWS = [
    (1, 1, "assistant", "Fine.\nThanks"), (1, 0, "user", "How are you?"), (2, 0, "user", CONTROL_TEXT),
    (2, 1, "assistant", CONTROL_TEXT), (3, 0, None, None), (3, 1, "assistant", None), (4, 0, "assistant", "a"),
    (4, 0, "assistant", "a"), (4, None, "system", "first"), (None, 0, "user", "no key"), (5, 0, "assistant", "long " * 300_000),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        found.setdefault(conv, []).append((role or "", text or ""))
    return {
        (conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
        for conv, turns in found.items()
        for learned in ["".join(t for r, t in turns if r == "assistant")]
    }


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 10])
def test_digests_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    many = ROWS + [(6, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]  # most turns in one conversation
    df = spark.createDataFrame([(*r, "clash") for r in many], "conv_id long, turn long, role string, text string, key string")
    formatted = chat.format_conversations(df.repartition(4), "conv_id", "turn", "role", "text")
    got = chat.conversation_digests(formatted, "conv_id").collect()
    assert {tuple(r)[:5] for r in got} == expected(many) and len(got) == 7
    assert all(r.formatted_chars > r.loss_chars for r in got)
    none = chat.format_conversations(df.limit(0), "conv_id", "turn", "role", "text")
    assert none.count() == 0 and chat.conversation_digests(none, "conv_id").count() == 0


def test_text_around_the_loop_stands_once(spark):
    df = spark.createDataFrame(ROWS[:4], "conv_id long, turn long, role string, text string")
    source = "[{% for m in messages %}{{ m.role | escape }},{% endfor %}]"
    rows = chat.format_conversations(df, "conv_id", "turn", "role", "text", source, Controls(",")).orderBy("conv_id", "part").collect()
    assert "".join(r.formatted for r in rows) == "[user,assistant,]" * 2
