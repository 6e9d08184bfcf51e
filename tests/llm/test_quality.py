"""Line labels and text counts of the quality rules, on made-up texts."""

import random
from itertools import product

import numpy as np

from salesmart.llm import quality

WORDS = "the river ran past seven old houses before it met another slower stream near town".split()


def line(rng: random.Random, bad: bool) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.randint(6, 14))]
    return " ".join(w + "%$"[i % 2] for i, w in enumerate(words)) if bad else " ".join(words).capitalize() + "."


def text(rng: random.Random, kinds: list[bool]) -> str:
    return "\n".join(line(rng, k) for k in kinds)


def features(value: str) -> np.ndarray:
    return np.array(quality.line_features(value.encode())[0])


def test_one_bad_line_is_found_among_good_ones():
    rng = random.Random(3)
    good = [text(rng, [False] * rng.randint(1, 60)) for _ in range(60)]
    bad = [text(rng, [rng.random() < 0.7 for _ in range(12)]) for _ in range(60)]
    model = quality.LineModel.fit([features(t) for t in good + bad], [1] * 60 + [0] * 60)
    for at in range(0, 21, 4):
        kinds = [i == at for i in range(21)]
        assert model.decode(features(text(rng, kinds))) == [int(not k) for k in kinds]


def test_decoding_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 8):
        model = quality.LineModel(rng.normal(size=(quality.FEATURES, 2)), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(n, quality.FEATURES))
        own = lines @ model.lines
        value = lambda s: sum(own[i, k] for i, k in enumerate(s)) + sum(model.links[a, b] for a, b in zip(s, s[1:]))
        assert tuple(model.decode(lines)) == max(product((0, 1), repeat=n), key=value)


def test_counts_equal_a_plain_restatement(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "é€ #a|\n#a\n\n #a|", "a b c d e a b c d e a", "x\x0b y\x1fz w"]
    texts += [text(rng, [rng.random() < 0.4 for _ in range(rng.randint(1, 9))] * rng.randint(1, 3)) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.LineModel(np.zeros((quality.FEATURES, 2)), np.zeros((2, 2)))
    for row in quality.quality(table, model).collect():
        value = texts[row.doc_id] or ""
        for space in "\t\x0b\x0c\r":
            value = value.replace(space, " ")
        words = [w for part in value.split("\n") for w in part.split(" ") if w]
        lines = [part for part in (texts[row.doc_id] or "").split("\n") if part.strip("\t\x0b\x0c\r ")]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in value)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
