"""Quality measures against a plain Python count; fences on made-up groups."""

from __future__ import annotations

import random
import re
from collections import Counter

from keyloom.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
              for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_measures_and_verdicts(spark):
    rnd = random.Random(2)
    words = ["été", "no", "yes|", "#a", "😀", "long-word", "b", "c", "d", "E", "e"]
    texts = ["".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "\t ", " "])
                     for _ in range(rnd.choice([3, 30, 200]))) for _ in range(120)]
    texts += [None, "", " \n\t", "a b c d e a b c d e", "x " * 5000, "same line\nsame line\n\n\n", "a b c d e"]
    plain = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(4000)]
    clean = [" ".join(rnd.sample(plain, 80)) for _ in range(300)]
    junk = [" ".join(w + "###" for w in rnd.sample(plain, 80)) for _ in range(5)]  # made-up junk
    rows = [(i, t, [None, "en"][i % 2], "s", "x", "y") for i, t in enumerate(texts)]
    rows += [(1000 + i, t, "fr", "t", "", "") for i, t in enumerate(clean)]
    rows += [(2000 + i, t, "fr", ["t", "rare"][i % 2], "", "") for i, t in enumerate(junk)]
    out = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(rows)
    for doc_id, text, *_ in rows:
        r, expected = out[doc_id], measures(text)
        assert tuple(r[n] for n in NAMES) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)
    assert all(out[1000 + i].kept for i in range(300)) and not any(out[2000 + i].kept for i in range(5))


def test_no_documents(spark):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
