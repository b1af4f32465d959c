"""A small byte-level convolutional network that scores documents for quality.

Each byte has a learned embedding. Filters read overlapping chunks that cover the whole document, the
strongest response of each filter anywhere in the text is kept, and a logistic unit combines them into
one probability. The network is trained in numpy on a bounded sample of labelled rows; scoring runs
over whole texts in Arrow batches. A long text is read in portions that share one cell, so no chunk is
missed and the network's arrays stay small however long the text is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_portions
from reelhouse.llm.samples import labelled_sample

CELL = 16  # a chunk is two cells, and the next chunk starts one cell later
DEPTH = 6
FILTERS = 16
PORTION_BYTES = 1 << 18  # a multiple of CELL
SAMPLE = 1500  # labelled texts of each class to train on, at most
STEPS = 1000
BATCH = 32


class Cells:
    """Texts as cells of byte values, the last one filled up with zeros; each text has two cells at least."""

    def __init__(self, texts: list[bytes | memoryview | None]):
        self.size = np.array([max(2, -(-len(t or b"") // CELL)) for t in texts], np.int64)
        self.first = np.concatenate(([0], np.cumsum(self.size)))
        self.bytes = np.zeros(self.first[-1] * CELL, np.uint8)
        for text, cell in zip(texts, self.first[:-1], strict=True):
            if text:
                self.bytes[cell * CELL:cell * CELL + len(text)] = np.frombuffer(text, np.uint8)


def overlapping_parts(texts: list[bytes | pa.Buffer | None], size: int) -> tuple[list[int], list[memoryview]]:
    """Every text in parts of ``size`` bytes and one cell more, with the number of the text each belongs to."""
    owner, parts = [], []
    for number, text in enumerate(texts):
        view = memoryview(text or b"")
        for start in range(0, max(1, len(view) - CELL), size):
            owner.append(number)
            parts.append(view[start:start + size + CELL])
    return owner, parts


class ByteNetwork:
    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        shape = {"bytes": (256, DEPTH), "filters": (2, CELL, DEPTH, FILTERS), "shift": (FILTERS,),
                 "combine": (FILTERS,), "bias": (1,)}
        scale = {"bytes": 0.5, "filters": 0.1, "shift": 0.0, "combine": 0.3, "bias": 0.0}
        self.weights = {k: (random.normal(size=s) * scale[k]).astype(np.float32) for k, s in shape.items()}

    def inputs(self, cells: Cells) -> np.ndarray:
        return self.weights["bytes"][cells.bytes].reshape(-1, CELL * DEPTH)

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Every filter's response to the chunk that starts at each cell but the last."""
        left, right = self.weights["filters"].reshape(2, -1, FILTERS)
        return (x @ left)[:-1] + (x @ right)[1:] + self.weights["shift"]

    def combined(self, strongest: np.ndarray) -> np.ndarray:
        total = np.maximum(strongest, 0) @ self.weights["combine"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def strongest(self, texts: list[bytes | memoryview | None]) -> np.ndarray:
        """Each filter's strongest response anywhere in each text."""
        cells = Cells(texts)
        z = self.responses(self.inputs(cells))
        spans = np.stack((cells.first[:-1], cells.first[1:] - 1), 1).ravel()  # chunks never cross texts
        return np.maximum.reduceat(z, spans[:-1])[::2]

    def score(self, texts: list[bytes | pa.Buffer | None], portion: int = PORTION_BYTES) -> np.ndarray:
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for owner, parts in text_portions(*overlapping_parts(texts, portion), portion):
            np.maximum.at(best, owner, self.strongest(parts))
        return self.combined(best)

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        cells = Cells(texts)
        x = self.inputs(cells)
        z = self.responses(x)
        at = np.stack([a + z[a:b - 1].argmax(0) for a, b in zip(cells.first[:-1], cells.first[1:], strict=True)])
        strongest = np.take_along_axis(z, at, 0)
        error = (self.combined(strongest) - labels).astype(np.float32) / len(labels)
        back = error[:, None] * self.weights["combine"] * (strongest > 0)
        filters = np.stack([np.einsum("tf,tfx->xf", back, x[at + k]) for k in (0, 1)])
        into = np.einsum("tf,kcdf->tfkcd", back, self.weights["filters"])
        seen = cells.bytes.reshape(-1, CELL)[np.stack((at, at + 1), 2)]
        bytes_ = np.zeros((256, DEPTH), np.float32)
        np.add.at(bytes_, seen.ravel(), into.reshape(-1, DEPTH))
        return {"bytes": bytes_, "filters": filters.reshape(self.weights["filters"].shape), "shift": back.sum(0),
                "combine": error @ np.maximum(strongest, 0), "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[bytes | None], labels: list[int], steps: int = STEPS, rate: float = 0.01) -> ByteNetwork:
        """Train with Adam on small random batches. Unless both labels occur, every text passes."""
        random = np.random.default_rng(2)
        labels = np.array(labels, np.float32)
        if len(np.unique(labels)) < 2:
            self.weights["combine"][:], self.weights["bias"][:] = 0, 5
            return self
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            own = random.choice(len(texts), min(BATCH, len(texts)), replace=False)
            for k, g in self.gradients([texts[j] for j in own], labels[own]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                size = np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6
                self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / size
        return self


def quality_score(network: ByteNetwork) -> Callable[[Column], Column]:
    """A column function that gives a text's probability of good quality; nulls count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = [text.as_buffer() for text in texts.cast(pa.large_binary())]
        return pa.array(network.score(values), pa.float64())

    return score


def train_quality_network(
    docs: DataFrame, labels: DataFrame, allowed: Column | None = None, per_class: int = SAMPLE,
    key: str = "doc_id", text: str = "text",
) -> ByteNetwork:
    """A network trained on at most ``per_class`` good and as many bad texts of the labelled rows.

    ``labels`` has the key and a column ``quality`` (1 good, 0 bad; others are passed over). Without
    texts of both labels, every text passes.
    """
    sample = labelled_sample(docs, labels, "quality", per_class, allowed, key, text)
    return ByteNetwork().fit([t for t, _ in sample], [y for _, y in sample])
