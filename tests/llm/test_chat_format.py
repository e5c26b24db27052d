"""The template language, and conversations read back from their training text.

All turns here are made up for the tests.
"""

import hashlib
import random

import pytest

from relaylens.llm.chat_format import CONTROLS, format_conversations, formatted_checksums
from relaylens.llm.chat_template import ControlStrings, Node, TemplateError, compile_template, fold_body, parse

SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(template, **names):
    return "".join(p.text for p in compile_template(template, CONTROLS)(**names))


@pytest.mark.parametrize(("template", "want"), [
    ("a {{ 'b' + \"c\" }} {{ 1 + 2 }}", "a bc 3"),
    ("{% for m in ms %}{{ loop.index }}{{ m.x }}{% if not loop.last %}, {% endif %}{% endfor %}", "1p, 2q"),
    ("{% for m in ms %}{% if m.x == 'p' %}P{% elif m['x'] in 'qr' %}Q{% else %}?{% endif %}{% endfor %}", "PQ"),
    ("x  {{- ms[1].x | upper -}}  \n y", "xQy"),
    ("{% set a = 'z' %}{{ a }}{{ missing.field }}{{ none }}{{ true and 0 or 'w' }}", "zw"),
    ("{{ '</s>' | escape }}{{ ' k ' | trim }}{{ 'it\\'s' }}", "<\\/s>kit's"),
    ("{{ ms.__class__ }}{{ text.upper }}", ""),
])
def test_templates_print(template, want):
    assert rendered(template, ms=[{"x": "p"}, {"x": "q"}], text="t") == want


@pytest.mark.parametrize("template", [
    "{% for m in ms %}", "{{ a", "{{ a.b() }}", "{% import os %}", "{{ a | eval }}", "{{ 1 + 'a' }}", "{% if a %}{% endfor %}",
    "{{ }}", "{{ a %}", "{% endif %}", "{{ a b }}", "{% for m in ms %}{% endfor m %}", "{% elif a %}"])
def test_broken_templates_are_refused_when_compiled(template):
    with pytest.raises(TemplateError):
        compile_template(template, CONTROLS)


def test_objects_are_out_of_reach():
    with pytest.raises(TemplateError):
        rendered("{{ a.real }}", a=3)


def test_constant_parts_are_folded():
    tree = fold_body(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}{{ x or y }}{{ false and x }}"), {"upper": str.upper})
    assert tree[0] == Node("print", (Node("constant", ("abCd",)),))
    assert [n.parts[0].kind for n in tree] == ["constant", "or", "constant"]


def test_generation_markers():
    pieces = list(compile_template("u{% generation %}a{{ x }}{% endgeneration %}u", CONTROLS)(x="b"))
    assert [(p.text, p.generated) for p in pieces] == [("u", False), ("a", True), ("b", True), ("u", False)]


def test_escaped_texts_hold_no_control_string_and_come_back():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(["<", "s>", "/s>", "[", "INST]", "\\", "a", "</s>", "[/INST]"]) for _ in range(rng.randrange(9)))
        escaped = CONTROLS.escape(text)
        assert CONTROLS.unescape(escaped) == text and not any(s in escaped for s in CONTROLS.strings)
    for wrong in ["<", "<<s>", "a\\b"]:
        with pytest.raises(TemplateError):
            ControlStrings(wrong)


@pytest.mark.parametrize("part_chars", [10, 1 << 20])
def test_conversations_come_back(spark, part_chars):
    rng = random.Random(2)
    words = ["hello", "</s>", "[INST] ok [/INST]", "<\\/s>", "é😀", "\n", "<s>", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice([None, " ".join(rng.choices(words, k=4))])) for c in range(30) for t in range(rng.randrange(1, 9))]
    rows += [rows[0], rows[0], (None, None, "assistant", "x" * 50_000), (None, 1, "[INST]", "")]
    rows += [(99, t, "assistant", "long") for t in range(3000)]
    want, by_id = set(), {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    for conv_id, own in by_id.items():
        own.sort(key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        want.add((conv_id, len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA), part_chars=part_chars)
    assert {tuple(r[:5]) for r in formatted_checksums(formatted).collect()} == want
    assert (formatted.where("part > 0").count() > 0) == (part_chars == 10)


def test_a_template_of_ones_own(spark):
    template = "{% for m in messages %}{{ m.role }}: {% generation %}{{ m.text }}{% endgeneration %}\n{% endfor %}"
    row = format_conversations(spark.createDataFrame([(1, 2, "b", "yes"), (1, 1, "a", "no?")], SCHEMA), template).first()
    assert row.text == "a: no?\nb: yes\n" and [row.text[s.start : s.end] for s in row.learned] == ["no?", "yes"]


def test_no_conversations(spark):
    assert formatted_checksums(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
