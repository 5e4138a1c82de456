"""The language network: its slopes, what it learns, and odd texts."""

import numpy as np

from revlake.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
# Made up for the test: words of two invented languages.
SYLLABLES = {"aa": ["ko", "ra", "mi", "tu"], "bb": ["sch", "ein", "ver", "öl"]}


def invented(lang, seed, words):
    chance = np.random.default_rng(seed)
    return " ".join("".join(chance.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_slopes_equal_measured_ones():
    network = language_id.new_network(["a", "b", "c"], 4, 1)
    exact = {name: value.astype(np.float64) for name, value in network.weights.items()}
    network = language_id.Network(network.languages, exact)
    chance = np.random.default_rng(2)
    codes, wanted = chance.integers(97, 100, (5, 6)).astype(np.uint8), chance.dirichlet([1, 1, 1], 5)
    _, slopes = network.slopes(codes, wanted)
    for name, value in exact.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        losses = []
        for change in (1e-2, -2e-2):
            value[place] += change
            losses.append(network.slopes(codes, wanted)[0])
        value[place] += 1e-2
        measured = (losses[0] - losses[1]) / 2e-2
        assert abs(slopes[name][place] - measured) < 1e-3 + 0.01 * abs(measured), name


def test_languages_of_held_out_and_odd_texts(spark):
    rows = [(k, invented(lang, k, 1 + k % 9), lang, "x") for k in range(120) for lang in SYLLABLES]
    odd = [(1, None, "aa", None), (2, "", "aa", None), (3, "12 €, ...", "aa", None), (4, "kora", None, None)]
    network = language_id.train(spark.createDataFrame(rows + odd, SCHEMA), size=6, steps=200, batch=64)
    assert network.languages == ["aa", "bb"]
    asked = [(k, invented(lang, k, 3), None, lang) for k in range(1000, 1050) for lang in SYLLABLES]
    asked += [(1, None, None, "und"), (None, " \n12", None, "und"), (5, "kora" * 20_000, None, "aa"),
              (5, "kora" * 20_000, None, "aa")]
    found = language_id.predict(spark.createDataFrame(asked, SCHEMA), network).collect()
    assert len(found) == len(asked)
    wanted = {(row[0], row[3]) for row in asked}
    assert {(r.doc_id, r.lang_pred) for r in found} == wanted
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in found)


def test_without_labels_every_text_is_undetermined(spark):
    none = spark.createDataFrame([], SCHEMA)
    network = language_id.train(none)
    assert language_id.predict(none, network).count() == 0
    one = spark.createDataFrame([(1, "word", None, None)], SCHEMA)
    assert [tuple(r) for r in language_id.predict(one, network).collect()] == [(1, "und", 0.0)]
