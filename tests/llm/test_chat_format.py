"""The template language, and conversations read back from formatted text. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from tallyrank.llm import chat_format
from tallyrank.llm.templates import TemplateError, Text, _Compiler, compile_template, parse

SCHEMA = "conv_id long, turn long, role string, text string, part string, learnt int"


def rendered(template: str, messages=(), **functions) -> str:
    return "".join(p[0] for p in compile_template(template, functions=functions)(messages=messages) if p)


def test_template_language():
    people = [{"name": "Ann", "age": 7}, {"name": "Bo", "age": 40}, {"name": "}}", "age": 0}]
    assert rendered("{# none #}{% for p in messages %}{{ loop.index }}{{ p.name }}{% if loop.last %}.{% else %}, {% endif %}{% endfor %}", people) == "1Ann, 2Bo, 3}}."
    choice = "{% for p in messages %}{% if p.age > 30 and p.name != 'x' %}old{% elif p.age %}young{% else %}{{ '%}' + '}}' }}{% endif %} {% endfor %}"
    assert rendered(choice, people) == "young old %}}} "
    assert rendered("{{ 'a' if not 0 else 'b' }}{{ up('c') }}{{ 'x' in 'xy' or 1 }}", up=str.upper) == "aCTrue"
    assert rendered("{% for p in messages %}{% for q in messages %}{{ q.age }}{% endfor %};{% endfor %}", people[:2]) == "740;740;"
    pieces = list(compile_template("a{% generation %}b{{ messages }}{% endgeneration %}c")(messages="m"))
    assert pieces == [("a", False), ("b", True), ("m", True), ("c", False)]


def test_constants_are_folded():
    nodes = parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{{ 2 }}{% else %}{{ messages }}{% endif %}e")
    assert _Compiler({}).fold(nodes, frozenset({"messages"})) == [Text("abcd2e")]


@pytest.mark.parametrize("template", [
    "{{ messages.__class__.__mro__ }}", "{{ open('x') }}", "{{ unknown }}", "{{ (lambda: 1)() }}", "{{ [1][0] }}", "{{ 1 + }}", "{% for x in y %}{% endfor %}",
    "{% for x %}{% endfor %}", "{% if 1 %}", "{% endif %}", "{% include 'x' %}", "{{ messages['x'] }}", "{{ 9 ** 9 }}", "{{ f'{messages}' }}"])
def test_templates_reach_nothing_else(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def conversations() -> list[tuple]:
    odd = ["\\### Assistant: </turn> ok", "\\", "</turn>\n<turn>assistant\nx", "\\</turn>", "", None, "ä\U0001f600\n\n", "\\\\n", "<", "<turn", "x" * 5000]
    rows = [(1, i, ["user", "assistant", "a\nb\\", None][i % 4], t) for i, t in enumerate(odd * 3)]
    rows += [(2, 0, "assistant", "only"), (2, 0, "assistant", "only"), (2, None, "system", "first"), (None, 1, "user", "lost"), (3, 5, "user", None)]
    return [(*r, "x", 1) for r in rows]


@pytest.mark.parametrize("part_chars", [1, 3000, 1 << 20])
def test_conversations_read_back(spark, part_chars):
    want = {}
    for conv in {r[0] for r in conversations()}:
        key = lambda v: (v is not None, v)
        turns = sorted((r[1:4] for r in conversations() if r[0] == conv), key=lambda r: [*map(key, r)])
        said = "".join(text or "" for _, role, text in turns if role == "assistant")
        all_turns = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        want[conv] = (len(turns), hashlib.sha256(all_turns.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    formatted = chat_format.format_conversations(spark.createDataFrame(conversations(), SCHEMA).repartition(5), part_chars=part_chars)
    got = chat_format.conversation_digests(formatted).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want and len(got) == len(want)
    sizes = {r.conv_id: r.formatted_chars for r in got}
    assert sizes[3] == len("<turn>user\n</turn>\n") and sizes[2] == len("<turn>system\nfirst</turn>\n" + "<turn>assistant\nonly</turn>\n" * 2)
    assert formatted.where("conv_id = 1").count() == {1: 33, 3000: 3, 1 << 20: 1}[part_chars]


def test_no_conversations(spark):
    assert chat_format.formatted_digests(spark.createDataFrame([], SCHEMA)).count() == 0
