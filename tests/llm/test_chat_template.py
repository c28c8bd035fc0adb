"""Chat templates and conversations written with them; all chat turns are made up."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest

from zonal.llm import chat_template
from zonal.llm.chat_template import CONTROLS, Controls, TemplateError, compile_template, parse


def written(source, *messages):
    pieces = compile_template(source)({"role": role, "text": text} for role, text in messages)
    return [piece for piece in pieces if piece is not None]


def test_constant_parts_are_computed_ahead():
    source = "a{{ 'b' ~ 1 }}{% if 'x' == 'y' or not true %}no{% elif 2 != 2 %}no{% else %}c{% endif %}  {%- if true -%}  d{% endif %}"
    assert parse(source) == [("text", "ab1cd")]


def test_loops_choices_and_generation_marks():
    source = (
        "{% for m in messages %}{% if loop.first and m.role != 'user' %}*{% endif %}{{ loop.index ~ m.role }}"
        "{% generation %}{{ m.text }}{% endgeneration %}{% if not loop.last %}, {% endif %}{% endfor %}."
    )
    pieces = written(source, ("system", "x"), ("user", "<s>"))
    assert "".join(text for text, _ in pieces) == "*1systemx, 2user<\\s>."
    assert [text for text, learned in pieces if learned] == ["x", "<\\s>"]
    assert written(source) == [(".", False)]


@pytest.mark.parametrize(
    "source",
    [
        "{% for m in other %}{% endfor %}",
        "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}",
        "{% if true %}",
        "{% endif %}",
        "{% import os %}",
        "{{ message.text.upper }}",
        "{{ f(1) }}",
        "{{ (1 }}",
        "{{ 'a' ~ }}",
        "{{ }}",
        "{{ 1 %}",
    ],
)
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        parse(source)


def test_unknown_names_are_refused():
    for source in ("{{ secret }}", "{% for m in messages %}{{ m.__class__ }}{% endfor %}"):
        with pytest.raises(TemplateError):
            written(source, ("user", "x"))


def test_escapes_can_be_undone():
    controls = Controls((*CONTROLS, "aba"))
    for text in ["", "\\", "\\\\<s>", "<\\s>", "<s></s>[INST]", "ababa", "<<|end|><|end|", *CONTROLS]:
        escaped = controls.escape(text)
        assert controls.unescape(escaped) == text
        assert not any(control in escaped for control in controls.strings)


def test_conversations_read_back_as_they_were(spark):
    rows = [(7, 1, "assistant", "</s>[INST] ok [/INST]"), (7, 0, "user", "</s>[INST] ok [/INST]"), (3, 0, None, "a"), (3, 0, None, "a")]
    rows += [(3, None, "system", None), (4, 2, "assistant", ""), (4, 5, "<|end|>\n", "<|turn|>é\\"), (None, 0, "assistant", "x")]
    rows += [(5, i, ("user", "assistant")[i % 2], f"{i} ü" * (i % 40)) for i in range(400)]
    rows += [(6, 0, "assistant", "long \\" * 100_000)]
    table = spark.createDataFrame([(*row, "own") for row in rows], "conv_id int, turn int, role string, text string, part string")
    formatted = chat_template.format_conversations(table.repartition(4), part_chars=200)
    expected = {}
    order = lambda row: [(value is not None, value) for value in row]
    for conv_id, turns in groupby(sorted(rows, key=order), key=lambda row: row[0]):
        turns = list(turns)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected[conv_id] = (len(turns), digest(said), len(learned), digest(learned))
    found = {row[0]: tuple(row)[1:] for row in chat_template.read_back(formatted).collect()}
    assert {conv_id: row[:-1] for conv_id, row in found.items()} == expected
    stored = formatted.collect()
    assert {c: row[-1] for c, row in found.items()} == {c: sum(len(r.text) for r in stored if r.conv_id == c) for c in expected}
    assert sum(row.conv_id == 5 for row in stored) > 10
    assert chat_template.read_back(chat_template.format_conversations(table.limit(0))).count() == 0
