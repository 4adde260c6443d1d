"""Phrases against counting every run of words in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from paperlane.llm import phrases
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain(rows, least, longest, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at : at + size])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for phrase, n in often.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    inside[part] = max(inside[part], n)
        scored = []
        for phrase, a in often.items():
            if 100 * inside[phrase] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus(seed):
    pick = random.Random(seed)
    rows = [(pick.choice(("en", "de", None, "und")), prose(seed + i, pick.randrange(300), 12)) for i in range(60)]
    rows += [("en", text) for text in ODD_TEXTS]
    rows += [("de", f"hot pair {pick.choice('abcdefgh')} {pick.choice('ijkl')}; Über ß hot pair\thot pair") for _ in range(400)]
    rows += [(None, "one passage, found very often indeed in all of them")] * 90
    return rows


def test_phrases_match_plain_counting(spark, monkeypatch):
    rows = corpus(5)
    table = spark.createDataFrame([(i, text, lang, "en", 1) for i, (lang, text) in enumerate(rows)],
                                  "doc_id long, text string, lang string, word string, count int").repartition(7)
    for least, best, group in ((30, 2000, 1 << 20), (3, 40, 500)):
        monkeypatch.setattr(phrases, "GROUP_WORDS", group)
        found = phrases.collocations(table, least=least, best=best)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain(rows, least, 4, best)


def test_scores_beyond_64_bits(spark):
    many = 5_000_000_000_000_000
    words = spark.createDataFrame([(1, "en", "a", many + 1), (2, "en", "b", many + 2)], "key long, lang string, word string, count long")
    pair = spark.createDataFrame([([1, 2], many)], "keys array<long>, count long")
    row = phrases.score_phrases(pair, words).first()
    assert row["score"] == 2_000_000 * many // (2 * many + 3)


def test_spread_phrases_keep_small_counts():
    columns = [np.array([7, 7, 7, 5], np.uint64), np.array([9, 9, 8, 6], np.uint64), np.zeros(4, np.uint64)]
    found, totals = phrases.sorted_counts(columns, np.array([2, 1, 1, 1]), 3, {0, 5, 6})
    assert {tuple(map(int, p)): int(n) for p, n in zip(found, totals, strict=True)} == {(7, 9, 0): 3, (5, 6, 0): 1}


def test_no_documents(spark):
    assert phrases.collocations(documents(spark, ["a b"]).limit(0)).count() == 0
