"""Line cleaning against a direct reading of the definitions."""

import re
from collections import Counter

import pyarrow as pa

from paperlane.llm import lines
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    with_words = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(with_words) - len(set(with_words)),
        len(covered),
        failed,
    )


def test_counts_match_definitions(spark):
    good = prose(1, 300)
    texts = [*ODD_TEXTS, good, good + "\n" + good, "é ü " * 40, "a b c a b c " * 9, "# $ | <x>\n" * 60, *(prose(i, 60 + i) for i in range(20))]
    rows = lines.judge_texts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:7] == counted(texts[row["doc_id"]]), texts[row["doc_id"]]
        assert not (row["base_failed"] and row["kept"])
    assert {r["doc_id"]: r["kept"] for r in rows}[len(ODD_TEXTS)]


def test_navigation_and_notices_are_removed(spark):
    body = prose(5, 120).strip()
    page = f"Home | About | News | Contact\n{body}\nAll rights reserved.\n"
    menus = "\n".join(["Home | About | News | Contact"] * 3 + [f"Item{i} | Page{i} | Next{i} | Last{i}" for i in range(30)])
    out = {r["doc_id"]: r for r in lines.clean_texts(documents(spark, [page, menus, None])).collect()}
    assert out[0]["text"] == body and out[0]["kept"]
    assert out[1]["text"] == "" and not out[1]["kept"]
    assert out[2]["text"] == "" and not out[2]["kept"]


def cleaned(text):
    return next(lines.clean_column(pa.array(["Home\nNews", text, "Contact"]).slice(1, 1), lines.LineRules())).decode()


def test_menus_without_separators_are_removed():
    body = "Our shop opened in 1990.\nIt sells tea and coffee."
    menu = "Home\nProducts\nAbout us\n\nContact \r\nТовары и цены"
    assert cleaned(f"{menu}\n{body}\n{menu}") == "\n".join(["", body, ""])
    texts = pa.array(["Home\nNews", "Products\nAbout us", "Contact"])
    assert [x.decode() for x in lines.clean_column(texts, lines.LineRules())] == texts.to_pylist()


def test_headings_and_wrapped_prose_stay():
    for text in (
        "Tea\nWhere it grows\nTea grows in warm and wet places.\n\nHow to brew a good cup at home\nBoil the water first.",
        "The old road leads from the harbour up to the market of\nLisbon and from there along the river, past the mills and\n"
        "the gardens that the town laid out for its visitors, to the\nbridge. Nobody uses it today.",
        "Où il a dû\nIl est venu.",
        "这是一个没有标点的长句子它在固定的宽度处换行\n" * 4 + "完。",
    ):
        assert cleaned(text) == text


def test_fragments_of_prose_are_removed():
    fragment = "The museum shows more than two hundred paintings from the collection of the"
    assert cleaned(f"It opens at nine.\n{fragment}\nTickets are sold at the door.\n{fragment}") == "It opens at nine.\nTickets are sold at the door."
    whole = f"Children pay half. {fragment}"
    assert cleaned(whole) == whole


def test_empty_table(spark):
    assert lines.judge_texts(documents(spark, [])).count() == 0
