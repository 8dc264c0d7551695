"""Formatted conversations read back exactly, by ids and by text."""

from __future__ import annotations

import hashlib
import random

import pytest

from keyloom.llm.chat_format import (
    Template, conversation_digests, default_coder, format_conversations, read_conversations,
)

# chat turns made up for these tests; some spell the template's markers
TEXTS = ["Hi there", "", None, "</s>[INST] ok [/INST]", r"<\/s> <\\/s> \<s>", "<</s>s>", "日本 ▁ é \x00\n",
         "[INST", "a" * 200_000, " " * 150_000 + "<s>"]


def conversations():
    rnd = random.Random(3)
    rows = [(c, rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", None, "a</s>b"]), rnd.choice(TEXTS), 1)
            for c in [*range(30), None] for _ in range(rnd.randint(1, 6))]
    return rows + rows[:3]


def ordered(rows):
    """Turns of each conversation in the order that is promised."""
    out = {}
    for conv, turn, role, text, _ in sorted(
            rows, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("part_tokens", [1 << 20, 50])
def test_reads_back_exactly(spark, part_tokens):
    rows, coder = conversations(), default_coder()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    formatted = format_conversations(turns, coder, part_tokens=part_tokens)
    read = read_conversations(formatted, coder)
    got = {}
    for r in sorted(read.collect(), key=lambda r: (r.part, r.place)):
        assert r.learned == (r.text if r.role == "assistant" else None)
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == ordered(rows)
    parts = formatted.groupBy("conv_id").count().where("count > 1").count()
    assert (parts > 0) == (part_tokens == 50)
    digests = {r.conv_id: r for r in conversation_digests(read).collect()}
    assert set(digests) == set(got)
    for conv, own in got.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert digests[conv][1:5] == (
            len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_formatted_text_has_no_marker_but_the_templates_own(spark):
    template, coder = Template(), default_coder()
    rows = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(TEXTS)],
                                 "conv_id long, turn long, role string, text string")
    row = format_conversations(rows, coder).first()
    names = dict(zip(range(coder.reserved, coder.reserved + 4), template.markers))
    text, plain = "", []
    for i in [*row.ids, coder.reserved]:
        if i in names:
            text, plain = text + coder.decode(plain) + names[i], []
        else:
            plain.append(i)
    turns = text.removeprefix("<s>").removesuffix("<s>").split("</s>")[:-1]
    assert [template.unescape(t.removeprefix("[INST]user[/INST]")) for t in turns] == [t or "" for t in TEXTS]
    digests = conversation_digests(read_conversations(format_conversations(rows, coder), coder)).first()
    assert digests.formatted_chars == len(text) - len("<s>")


def test_escaping_is_reversible():
    rnd, template = random.Random(1), Template()
    for _ in range(20_000):
        text = "".join(rnd.choices(["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "x"], k=rnd.randint(0, 9)))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(m in escaped for m in template.markers)
    with pytest.raises(ValueError):
        Template(end="<<s>")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    coder = default_coder()
    assert conversation_digests(read_conversations(format_conversations(none, coder), coder)).count() == 0
