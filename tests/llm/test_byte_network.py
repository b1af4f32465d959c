"""The quality network's scores against a plain loop over all chunks, and long texts read in portions."""

import numpy as np
import pytest
from corpus import sentence

from reelhouse.llm.quality_classifier import CELL, ByteNetwork

TEXTS = ["", "word", "x" * CELL, "y" * (2 * CELL), "z" * (2 * CELL + 1), "ünï cödé ß 語 " * 9, sentence(1, 20_000)]


def score_chunk_by_chunk(network: ByteNetwork, text: bytes) -> float:
    padded = text.ljust(max(2, -(-len(text) // CELL)) * CELL, b"\0")
    filters = network.weights["filters"].reshape(-1, network.weights["filters"].shape[-1])
    strongest = np.full(filters.shape[1], -np.inf)
    for start in range(0, len(padded) - CELL, CELL):
        seen = network.weights["bytes"][list(padded[start:start + 2 * CELL])].ravel()
        strongest = np.maximum(strongest, seen @ filters + network.weights["shift"])
    total = np.maximum(strongest, 0) @ network.weights["combine"] + network.weights["bias"][0]
    return 1 / (1 + np.exp(-total))


@pytest.mark.parametrize("portion", [CELL, 5 * CELL, 1 << 18])
def test_scores_equal_a_loop_over_chunks(portion):
    network = ByteNetwork(seed=3)
    texts = [t.encode() for t in TEXTS]
    want = [score_chunk_by_chunk(network, t) for t in texts]
    assert np.allclose(network.score([*texts, None], portion), [*want, want[0]], atol=1e-5)
    assert len(network.score([])) == 0
