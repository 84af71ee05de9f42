"""Memory that the steps over word n-grams take beside the text itself."""

import tracemalloc

import numpy as np
import pyarrow as pa

from scriptorium.llm import features, toxicity
from scriptorium.llm.textbytes import WordFinder, letters_and_digits, text_blocks


def test_features_of_many_texts_need_little_memory_at_once():
    rng = np.random.default_rng(1)
    made_up = pa.array([" ".join(map(str, rng.integers(0, 9999, 400))) for _ in range(4000)])
    finder = WordFinder(letters_and_digits())
    tracemalloc.start()
    seen = 0
    for _, offsets, data in text_blocks(made_up):
        seen += len(offsets) - 1
        features.row_features(finder.find(offsets, data), toxicity.GRAMS, toxicity.BITS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == 4000
    assert peak < 64 << 20
