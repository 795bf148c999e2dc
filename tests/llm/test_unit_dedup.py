"""Removed lines against a plain pass over the documents in order of their ids."""

from __future__ import annotations

from panelforge.llm import unit_dedup
from tests.llm.conftest import invented_text


def test_keeps_the_earliest_occurrence(documents):
    shared = "This passage stands in many documents of the table"
    texts = [None, "", f"{invented_text(1)}\n{shared}", f"{shared}\nYes.\n{shared.upper()} ", f"  {shared}\t\nYes.\nend of the é text 😀 here", shared, invented_text(2)]
    rows = {r["row"]["doc_id"]: r for r in unit_dedup.remove_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            key = " ".join(line.lower().split())
            if len(key.split()) < unit_dedup.MIN_WORDS or key not in seen:
                kept.append(line)
            if len(key.split()) >= unit_dedup.MIN_WORDS:
                seen.add(key)
        assert (rows[i]["row"]["text"] or "") == "\n".join(kept)
        gone = [text[s["start"]:s["start"] + s["length"]] for s in rows[i]["removed"]]
        assert len(gone) + len(kept) == len((text or "").split("\n")) and all(" ".join(g.lower().split()) in seen for g in gone)
    assert rows[0]["row"]["text"] is None and rows[2]["row"]["items"] == "x"


def test_repeated_rows_are_one_document(documents):
    text = invented_text(4)
    rows = unit_dedup.remove_repeats(documents([text, text, text, text], [1, 1, 2, None])).collect()
    assert sorted((str(r["row"]["doc_id"]), r["row"]["text"]) for r in rows) == [("1", text), ("1", text), ("2", ""), ("None", text)]
    assert unit_dedup.remove_repeats(documents(["a"]).limit(0)).count() == 0


def test_passages_inside_longer_lines_go(documents):
    passage = invented_text(9, 1, 60)
    listed = invented_text(10, 20, 3)
    texts = [f"{invented_text(1, 1, 7)} {passage} {invented_text(2, 1, 9)}", f"{invented_text(3, 1, 20)} {passage} {invented_text(4, 1, 5)}\nA last line", f"A list\n{listed}", f"Again é\n{listed}\nthe end"]
    rows = {r["row"]["doc_id"]: r for r in unit_dedup.remove_repeats(documents(texts)).collect()}
    assert rows[0]["row"]["text"] == texts[0] and rows[2]["row"]["text"] == texts[2]
    for i, around in ((1, [invented_text(3, 1, 20), invented_text(4, 1, 5) + "\nA last line"]), (3, ["Again é", "the end"])):
        text = rows[i]["row"]["text"]
        assert text.startswith(around[0]) and text.endswith(around[1])
        assert len(text.split()) <= len(" ".join(around).split()) + 20
        gone = " ".join(texts[i][s["start"]:s["start"] + s["length"]] for s in rows[i]["removed"]).split()
        assert sorted(gone + text.split()) == sorted(texts[i].split())
