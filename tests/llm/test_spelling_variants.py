import random

from ranklex.llm import spelling_variants
from ranklex.llm.spelling_variants import group_variants, near_words, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_near_words_equal_comparing_all(spark):
    draw = random.Random(12)
    words = {"".join(draw.choices("aabcé", k=draw.randint(1, 12))) for _ in range(900)}
    for word in sorted(words)[::2]:
        at = draw.randrange(len(word))
        words.add(word[:at] + draw.choice(["", "b", "cc"]) + word[at + draw.randint(0, 1) :])
    words |= {"z" * 5000, "z" * 5001}
    words.discard("")
    wanted = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted) > 1000


def test_frequent_grams_enter_the_dictionary(spark):
    words = spark.createDataFrame([(f"{c}{d}ation",) for c in "abcdefgh" for d in "lmnop"], "word string")
    assert {"ation", "atio", "tion", "ion"} <= spelling_variants._dictionary(words).grams


def test_forms_roots_and_ties(spark):
    counts = {"kitten": 100, "kiten": 20, "kitenn": 4, "mitten": 100, "bitten": 19, "walrus": 5, "short": 50, None: 9}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)]
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, "word string, n int"), 5, 4).collect()}
    assert got == {
        "kitten": (None, "kitten", 100, 3, None), "mitten": (None, "mitten", 100, 2, None), "bitten": ("kitten", "kitten", 19, 2, 100),
        "kiten": ("kitten", "kitten", 20, 2, 100), "kitenn": ("kiten", "kitten", 4, 1, 20), "walrus": (None, "walrus", 5, 0, None), "short": (None, "short", 50, 0, None),
    }
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-CÉ d2e ÀÉ竜x", 0), (2, None, 0), (3, "", 0)], "doc_id int, text string, word int")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, w) for w in ("ab", "cÉ", "d", "e", "ÀÉ", "x")]
