import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.overlaps import iter_intersection_sizes, find_spanning_links


@pytest.mark.parametrize("n_right", [1, 200])
def test_intersection_sizes_are_exact_for_frequent_and_rare_elements(n_right):
    rng = random.Random(5)
    sets = [
        [
            *rng.sample(range(-20, 0), rng.randint(0, 20)),
            *rng.sample(range(3000), rng.randint(1, 30)),
        ]
        for _ in range(600 + n_right)
    ]
    left, right = sets[:600], sets[600:]
    actual = np.vstack(
        [sizes for _, sizes in iter_intersection_sizes(pa.array(left), pa.array(right))]
    )
    assert actual.tolist() == [
        [len(set(left_set).intersection(right_set)) for right_set in right]
        for left_set in left
    ]


def test_emits_one_edge_per_merged_label():
    left = pa.table(
        {"label": [9, 8, 8, 7], "shingles": [[1, 2, 3], [1, 2, 3, 4], [5, 6], [1, 2]]}
    )
    right = pa.table({"label": [6, 5, 4], "shingles": [[1, 2, 3, 4], [5, 6], [7]]})
    assert find_spanning_links(left, right, 75).to_pydict() == {
        "node": [6, 8, 9],
        "other": [5, 5, 5],
    }
