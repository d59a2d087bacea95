"""Scores of many texts at once."""

import tracemalloc

import numpy as np

from seriescast.llm.line_crf import OWN_FEATURES, LineField

FIELD = LineField(np.linspace(-1, 1, 3 * OWN_FEATURES), np.array([[0.2, -0.1], [0.0, 0.3]]), 2.0, -1.0)


def long_texts(count):
    return [b"".join(b"%d words, line %d!\n" % (k, n) for n in range(1500)) for k in range(count)]


def test_memory_does_not_grow_with_the_number_of_texts():
    def peak(count):
        texts = long_texts(count)
        tracemalloc.start()
        FIELD.scores(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(180) < 1.5 * peak(60)


def test_scores_do_not_depend_on_the_other_texts():
    texts = [None, b"", *long_texts(100), b" \n", b"One line."]
    alone = np.concatenate([FIELD.scores([text]) for text in texts])
    assert np.allclose(FIELD.scores(texts), alone, rtol=0, atol=1e-12)
    assert FIELD.scores([]).shape == (0,)
