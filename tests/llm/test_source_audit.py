"""The audit of sources against plain counting with Python's unlimited integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from panelforge.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, min_documents=3, top=200):
    """``rows`` are (text, lang, source)."""
    counts, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(_lower(text or ""))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(o, sum(f(share[s][t], share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(share[s][t], whole[t])) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)}
    return out


def _rows(seed, n):
    """Made-up documents, some without text, language, source or any term."""
    r = random.Random(seed)
    words = ["der", "Die", "été", "ÉTÉ", "x" * 50, "river", "a1b", "don't", "日本", "stone,", "light", "12", "the", "The"]
    rows = [(" ".join(r.choices(words, range(1, 15), k=r.randrange(1, 30))), r.choice(["en", "fr", None, "e n"]), r.choice(["s1", "s2", "s3", None])) for _ in range(n)]
    return rows + [(None, "en", "s9"), ("", "xx", "s1"), ("only here", "xx", "s2"), ("1 2 3", "fr", None)] + rows[:3]


def _run(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, count int, term string").repartition(3)
    out = source_audit.audit(docs, **settings).collect()
    assert len(out) == len(set(out))
    return {tuple(r) for r in out}


def test_equals_plain_counting(spark):
    rows = _rows(1, 80)
    assert _run(spark, rows) == brute_force(rows)


def test_short_ranking(spark):
    rows = _rows(2, 40) + [(" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(j, 600 + j)), "en", f"s{j}") for j in range(4)]
    assert _run(spark, rows, top_terms=5) == brute_force(rows, top=5)


def test_without_kept_terms(spark):
    rows = [("one two", "en", "a"), ("one", "en", "b")]
    assert _run(spark, rows) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert _run(spark, rows, min_documents=1) == brute_force(rows, 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_audit.audit(docs).count() == 0
