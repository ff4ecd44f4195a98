from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockweave.llm.arrays import mix64
from stockweave.llm.tally import GlobalCounts, serialize_counts, read_answers

# More consecutive blocks than fit in one batch, then an ID gap, an out-of-order ID and an empty block.
SIZES = dict.fromkeys([*range(10, 310), 2**33, 3], 200) | {4: 0, 5: 3000}
KEYS = {
    block: np.sort(mix64(np.arange(size) + block % 1000))
    for block, size in SIZES.items()
}


@pytest.fixture
def tally(spark):
    serialized_counts = pa.concat_arrays(
        [serialize_counts(keys, np.full(len(keys), 2)) for keys in KEYS.values()]
    )
    return GlobalCounts(
        spark.createDataFrame(
            pa.table({"block": list(KEYS), "words": serialized_counts})
        ).coalesce(1),
        "words",
    )


def test_each_block_receives_global_counts_for_its_keys(tally):
    counts = Counter(np.concatenate(list(KEYS.values())).tolist())
    global_counts = tally.answers().toArrow()
    for block, keys in KEYS.items():
        block_rows = global_counts.filter(global_counts["block"].to_numpy() == block)
        assert read_answers(block_rows, "words").tolist() == [
            2 * counts[key] for key in keys.tolist()
        ]


def test_small_blocks_are_batched_to_reduce_shuffle_rows(tally):
    assert tally._slices.count() < len(KEYS)
