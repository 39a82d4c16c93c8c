"""The questions and documents are made up for the tests."""

import random
import re

from noteflow.llm import benchmark
from tests.llm.helpers import corpus, frame, sentence

QUESTION = ("On market day Anna buys 12 apples at the old stall while Bruno carries 5 kg of dark flour home. "
            "How much more than Anna does Bruno carry if each of the 12 apples is sold again?")


def leaks(spark, docs, items):
    df = benchmark.find_leaks(frame(spark, docs), frame(spark, items, "item_id bigint, text string"))
    return {(r["doc_id"], r["item_id"]): r["share"] for r in df.collect()}


def test_exact_and_changed_questions(spark):
    rng = random.Random(1)
    noise = [sentence(rng, 90) for _ in range(6)]
    other = QUESTION.replace("Anna", "Clara").replace("Bruno", "David").replace("12", "31").replace("5 kg", "8 pounds")
    mixed = other.replace("than Clara", "than Emil").replace("the 31 apples", "the 44 apples")
    docs = [(1, noise[0] + " " + QUESTION + " " + noise[1]), (2, noise[2] + "\n" + other), (3, mixed),
            (4, noise[3]), (5, None), (6, ""), (None, QUESTION), (7, QUESTION[:40]), (8, QUESTION), (8, QUESTION)]
    got = leaks(spark, docs, [(70, QUESTION), (70, QUESTION), (71, None), (72, "too short"), (None, QUESTION)])
    assert set(got) == {(1, 70), (2, 70), (8, 70)}
    assert got[8, 70] == 1


def test_whole_items_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(12, 60)).capitalize() + ".") for i in range(30)]
    docs = [(i, sentence(rng, 100) + (" " + items[i][1] if i % 3 == 0 else "") + " " + sentence(rng, 50))
            for i in range(30)] + [(100 + d, t) for d, t in corpus(9)]
    assert set(leaks(spark, docs, items)) == {(i, i) for i in range(0, 30, 3)}


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, QUESTION)]) == {}
    assert leaks(spark, [(1, QUESTION)], []) == {}


def test_short_items_and_items_of_values(spark):
    items = [(1, "Who painted the blue door?"), (2, "7 12 19 44 3 8 21 5 90 6"), (3, "Rome"), (4, "?!")]
    docs = [(1, "He asked: who painted the blue door, and left."), (2, "So 7, 12, 19, 44, 3, 8, 21, 5, 90, 6."),
            (3, "Who painted the door blue? 12 7 19 44 3 8 21 5 9 6"), (4, "rome"), (5, "?!")]
    assert leaks(spark, docs, items) == {(1, 1): 1, (2, 2): 1, (4, 3): 1}


def test_copies_with_one_inconsistent_value(spark):
    got = leaks(spark, [(1, QUESTION.replace("than Anna", "than Clara"))], [(70, QUESTION)])
    assert set(got) == {(1, 70)} and got[1, 70] < 1


STORY = ("Tom has 3 red apples. Mary has 5 green pears and gives 2 of them to Tom. Émile sells 12 figs to Mary. "
         "How many pieces of fruit does Tom hold when Émile has gone home?")


def test_names_at_sentence_starts_and_with_accents(spark):
    changed = STORY
    for old, new in (("Tom", "Øyvind"), ("Mary", "Zoë"), ("Émile", "Łukasz"), ("3", "41"), ("5", "7"), ("2", "6"), ("12", "90")):
        changed = changed.replace(old, new)
    values = "Add 3 4 5 6 7 8 9 for Ann Bob Cid and then divide all of it by 12 13 14 15 16 once more"
    docs = [(1, "So it goes. " + changed + " Nobody knows."), (2, changed.replace("Zoë has", "Ida has")),
            (3, values.replace("Ann", "Eve").replace("13", "77"))]
    got = leaks(spark, docs, [(1, STORY), (2, values)])
    assert got == {(1, 1): 1, (3, 2): 1}


def plain_leaks(docs, items):
    """Shares by comparing the windows of every document and every item at every shift."""
    out = {}
    for item, question in items:
        own = list(windows(question))
        for doc, text in docs:
            shifts, there = {}, list(windows(text))
            for at, form, slots in own:
                for place, other, values in there:
                    if form == other:
                        shifts.setdefault(place - at, []).append((form, slots, values))
            counted = set()
            for hits in shifts.values():
                pairs = {p for _, a, b in hits for p in zip(a, b)}
                agree = len(pairs) == len({a for a, _ in pairs})
                counted |= {form for form, a, b in hits if agree or a == b}
            share = len(counted) / len({form for _, form, _ in own})
            if share >= 0.5:
                out[doc, item] = share
    return out


def windows(text):
    """(place, template, values) of every window, word by word."""
    words = re.findall(r"[^\s!-/:-@\[-`{-~]+", text)
    forms = []
    for i, w in enumerate(words):
        if w.isdecimal():
            forms.append("0")
        elif i and words[i - 1].isdecimal() and w.lower() in benchmark.UNITS:
            forms.append("u")
        else:
            forms.append("N" if w[0].isupper() and not w[1:2].isupper() else "=" + w.lower())
    for at in range(len(words)):
        for end in range(at + 8, min(at + 32, len(words)) + 1):
            if sum(f[0] == "=" for f in forms[at:end]) >= 4:
                yield at, tuple(forms[at:end]), tuple(w.lower() for w, f in zip(words[at:end], forms[at:end]) if f[0] != "=")
                break


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(4)

    def text(n):
        return " ".join(rng.choice(["Anna", "Ben", "3", "14", "5", "kg", "the", "old", "door", "is", "red", "and", "so"])
                        for _ in range(n))

    items = [(i, text(rng.randint(12, 30))) for i in range(12)]
    docs = []
    for d in range(40):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["Carl", "77", "blue"])
        docs.append((d, text(10) + " " + " ".join(words[rng.randrange(6):]) + " " + text(9)))
    want = plain_leaks(docs, items)
    assert leaks(spark, docs, items) == want and len(want) > 10
