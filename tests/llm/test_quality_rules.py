"""The measures against a plain count in Python, and the rules on good and bad texts."""

from __future__ import annotations

import re

from panelforge.llm import quality_rules
from tests.llm.conftest import invented_text


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(documents):
    texts = [None, "", " \t\n ", "a", "a b", "a b c a b c", "x x x x x", "a b c d a b c\na b c d a b c\n \n  \n",
             "# é 日本 😀 & <b>\x0b\x0c\rq\x1cw\x85e\n\n#", "one two\none two\none two ", invented_text(1) + "\n" + invented_text(1),
             "in in in of in in in", "\n".join(f"{i % 7} {i % 3} z" for i in range(200))]
    rows = {r["doc_id"]: r for r in quality_rules.judge(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counted(text), text
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_rules_keep_prose_and_reject_noise(documents):
    prose = "The river runs past the old house and the light of the morning is on the water. " * 1
    good = " ".join(f"{prose}It was day {i} of the walk." for i in range(1, 2)) + " " + " ".join(
        f"The {a} and the {b} of {a}{b}" for a, b in zip("abcdefghijk", "lmnopqrstuv"))
    noise = " ".join(f"w{i}###" for i in range(80))
    rows = [(1, good, "a"), (1, good, "a"), (2, noise, "b"), (3, None, None), (None, good, "c")]
    docs = documents([r[1] for r in rows], [r[0] for r in rows])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 1]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(documents):
    plan = quality_rules.judge(documents(["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
