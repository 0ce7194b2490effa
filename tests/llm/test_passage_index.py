import random

import numpy as np
import pytest

from shelfspark.llm.passage_index import PassageIndex, earlier_windows


def test_ranges_count_occurrences():
    text = np.array([*random.Random(5).choices(range(1, 6), k=400), 0])
    index = PassageIndex(text, 4)
    for start in range(0, 390, 7):
        pattern = text[start:start + 4]
        found = np.array([[0], [len(text)]])
        for symbol in pattern[::-1]:
            found = index.extend(np.array([symbol]), found)
        places = [i for i in range(len(text) - 3) if (text[i:i + 4] == pattern).all()]
        assert sorted(index.suffixes[found[0, 0]:found[1, 0]]) == places


@pytest.mark.parametrize("shard", [2, 7, 1000])
def test_divided_keys_equal_brute_force(spark, shard):
    draw = random.Random(shard)
    passages = [(1, i, 0, draw.randrange(12), draw.choices([2**64 - 1, 5, 6], k=draw.randrange(3, 9))) for i in range(40)]
    first = {}
    for *_, least, symbols in passages:
        for at in range(len(symbols) - 2):
            window = tuple(symbols[at:at + 3])
            first[window] = min(least, first.get(window, least))
    expected = sorted((content, at) for _, content, _, least, symbols in passages for at in range(len(symbols) - 2)
                      if first[tuple(symbols[at:at + 3])] < least)
    rows = spark.createDataFrame([(*row, np.array(symbols, np.uint64).tobytes()) for *row, symbols in passages],
                                 "key long, content long, offset int, least long, symbols binary")
    assert sorted(map(tuple, earlier_windows(rows, 3, shard).collect())) == expected
