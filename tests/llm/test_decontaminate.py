"""Questions planted in made-up documents, as they are and with other numbers and names."""

from __future__ import annotations

import random

from headway.llm.decontaminate import contaminated

QUESTIONS = [
    (1, "A farmer called Anna sells 12 apples and 30 pears on Monday. Later Anna gives 12 apples to her brother Tom, who walks 5 km home."),
    (2, "Which river runs past the old mill and under seven bridges before it meets the sea near a chalk cliff?"),
    (3, "Name three noble gases now"),
    (4, "Why?"),
    (5, None),
    (None, "A question without an id is never reported by anything at all here."),
]


def test_finds_copies_and_new_parameters(spark):
    rng = random.Random(0)
    filler = lambda n: " ".join(rng.choice(["oak", "stone", "Berlin", "9", "wind", "often"]) for _ in range(n))
    changed = QUESTIONS[0][1].replace("Anna", "Maria").replace("12", "1,300").replace("30", "4.5").replace("Tom", "Ali")
    mixed = changed.replace("Later Maria", "Later Olga")
    docs = [
        (10, filler(400) + ".\n" + QUESTIONS[0][1] + " " + filler(50)),
        (11, filler(3) + ". " + changed),
        (12, filler(3) + ". " + mixed),
        (13, QUESTIONS[1][1].upper().lower()),
        (14, "name three noble gases now, " + filler(20)),
        (15, "Why? " + filler(300)),
        (16, " ".join(QUESTIONS[1][1].split()[:11]) + " " + filler(30)),
        (17, None), (18, ""), (13, QUESTIONS[1][1]), (None, QUESTIONS[1][1]), (19, "7 " * 5_000),
    ]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(QUESTIONS + QUESTIONS[:1], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in contaminated(frame, benchmark).collect()}
    assert found == {(10, 1): True, (11, 1): False, (13, 2): True, (14, 3): True}
    assert contaminated(frame.limit(0), benchmark).count() == 0
    assert contaminated(frame, benchmark.limit(0)).count() == 0


def test_finds_names_that_begin_sentences_and_any_verbatim_copy(spark):
    """Made-up questions: short sentences that begin with a name, and one of mostly numbers."""
    short = "Tom has 5 apples. Tom gives 2 to Ann."
    long = short + " Tom buys 9 more. Tom eats 1 of them. How many does Tom have?"
    numbers = "Add 3 4 5 6 7 8 9 10 11 12 13 14"
    renamed = lambda text: text.replace("Tom", "Sue").replace("Ann", "Bob").replace("5", "7").replace("2", "7")
    docs = [
        (1, "It rains. " + renamed(short)), (2, "It rains. " + renamed(long)), (3, "so " + numbers + " now"),
        (4, QUESTIONS[1][1].upper()), (5, QUESTIONS[1][1].title()),
        (6, "Sue has 7 apples. Kim gives 7 to Bob."), (7, "Add 4 3 6 5 8 7 10 9 12 11 14 13"),
    ]
    benchmark = spark.createDataFrame([(1, short), (2, long), (3, numbers), (4, QUESTIONS[1][1])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): False, (2, 2): False, (3, 3): True, (4, 4): True, (5, 4): True}


def test_finds_questions_with_added_words_and_spelled_numbers(spark):
    first, second = QUESTIONS[0][1], QUESTIONS[1][1]
    words = second.split()
    twice = first.replace("farmer called", "farmer once called").replace("Later Anna", "Later that Anna")
    docs = [(i, "We ask: " + " ".join([*words[:i], "really", *words[i:]])) for i in range(1, 20)]
    docs += [(30, twice), (31, first.replace("12", "twenty-four").replace("30", "1 300").replace("5 km", "two hundred km"))]
    docs += [(40, " ".join(w for k in range(0, 20, 5) for w in [*words[k : k + 5], *("one may well want to add".split())]))]
    benchmark = spark.createDataFrame(QUESTIONS[:2], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {*((i, 2) for i in range(1, 20)), (30, 1), (31, 1)}


def brute_force(text: str, question: str) -> bool:
    """Plain words only: windows of eight compared one by one, stretches grown shift by shift."""
    said, asked = text.split(), question.split()
    at_shift: dict[int, set[int]] = {}
    for i in range(len(said) - 7):
        for k in range(len(asked) - 7):
            if said[i : i + 8] == asked[k : k + 8]:
                at_shift.setdefault(i - k, set()).update(range(k, k + 8))
    best, stretch, before = 0, set(), None
    for shift in sorted(at_shift):
        stretch = stretch | at_shift[shift] if before is not None and shift - before <= 8 else at_shift[shift]
        best, before = max(best, len(stretch)), shift
    return best >= min(len(asked), 6 + len(asked) / 3)


def test_equals_a_plain_search_on_edited_questions(spark):
    rng = random.Random(5)
    vocabulary = ["oak", "stone", "wind", "often", "river", "cold", "bread", "quiet", "under", "paper"]
    questions = {k: [rng.choice(vocabulary) for _ in range(rng.randint(8, 45))] for k in range(12)}
    docs = []
    for i in range(240):
        text = list(questions[i % 12])
        for _ in range(rng.randint(0, 5)):
            k = rng.randrange(len(text))
            text[k : k + rng.randint(0, 2)] = [rng.choice(vocabulary) for _ in range(rng.randint(0, 11))]
        docs.append((i, " ".join([*(rng.choice(vocabulary) for _ in range(rng.randint(0, 30))), *text])))
    benchmark = spark.createDataFrame([(k, " ".join(q)) for k, q in questions.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    wanted = {(i, k) for i, text in docs for k, q in questions.items() if brute_force(text, " ".join(q))}
    assert found == wanted and 60 < len(wanted) < 240
