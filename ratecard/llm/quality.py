"""A quality classifier that reads every passage of a document.

Attention-based multiple-instance learning: only whole documents are labelled,
though often a few passages decide.  A text is cut into passages; each is
encoded by how often characters and pairs of character classes occur in it; a
hidden layer turns the encoding into a vector; and a gated attention layer
learns from the documents' labels how much each passage's vector counts.  The
weighted vector of the document gives its score.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


PASSAGE_BYTES = 512
SLICE_BYTES = 4096 * PASSAGE_BYTES
MOST_TRAINING_PASSAGES = 32

# Character classes whose neighbourhood is counted: lower and upper case, digits,
# blanks, line ends, stops, other marks, and bytes beyond ASCII.
CLASSES = np.full(256, 7, np.int64)
for _number, _members in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\n\r", ".,;:", "")):
    CLASSES[[ord(c) for c in _members]] = _number
CLASSES[[c for c in range(128) if CLASSES[c] == 7]] = 6
WIDTH = 129 + 64 + 1


def encode(text: bytes) -> np.ndarray:
    """One row for each passage of about ``PASSAGE_BYTES``; together they cover the whole text, however long."""
    return np.vstack([_encode(text[i : i + SLICE_BYTES]) for i in range(0, max(1, len(text)), SLICE_BYTES)])


def _encode(text: bytes) -> np.ndarray:
    count = max(1, len(text) // PASSAGE_BYTES)
    symbols = np.frombuffer(text, np.uint8)
    passage = np.arange(len(symbols)) * count // max(1, len(symbols))
    kinds = CLASSES[symbols]
    single = np.bincount(passage * 129 + np.minimum(symbols, 128), minlength=count * 129).reshape(count, 129)
    pairs = np.bincount(passage[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=count * 64).reshape(count, 64)
    length = np.maximum(1, single.sum(1, keepdims=True))
    return np.hstack([np.sqrt(single / length), np.sqrt(pairs / length), np.log10(length) / 4]).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights by layer, and the mean and spread of the encodings they were fitted to."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` has the first passage of each document."""
        w = self.weights
        sizes = np.diff(np.r_[starts, len(passages)])
        x = (passages - self.mean) / self.spread
        hidden = np.tanh(x @ w["hidden"] + w["hidden_bias"])
        value, gate = np.tanh(hidden @ w["value"]), _sigmoid(hidden @ w["gate"])
        power = (value * gate) @ w["attention"]
        power = np.exp(power - np.repeat(np.maximum.reduceat(power, starts), sizes))
        share = power / np.repeat(np.add.reduceat(power, starts), sizes)
        pooled = np.add.reduceat(share[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"])
        return {"x": x, "hidden": hidden, "value": value, "gate": gate, "share": share, "pooled": pooled, "score": score, "sizes": sizes}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(passages, starts)
        error = (f["score"] - labels) / len(labels)
        by_passage = np.repeat(error, f["sizes"])
        worth = f["hidden"] @ w["out"]
        power = by_passage * f["share"] * (worth - np.repeat(f["pooled"] @ w["out"], f["sizes"]))
        gated = power[:, None] * w["attention"]
        value = gated * f["gate"] * (1 - f["value"] ** 2)
        gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
        hidden = (by_passage * f["share"])[:, None] * w["out"] + value @ w["value"].T + gate @ w["gate"].T
        hidden = hidden * (1 - f["hidden"] ** 2)
        return {
            "hidden": f["x"].T @ hidden, "hidden_bias": hidden.sum(0), "value": f["hidden"].T @ value, "gate": f["hidden"].T @ gate,
            "attention": (f["value"] * f["gate"]).T @ power, "out": f["pooled"].T @ error, "out_bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, units: int = 24, epochs: int = 40, batch: int = 64, seed: int = 7) -> AttentionModel:
    """Fit the model to documents, given as arrays of encoded passages, by Adam."""
    random = np.random.default_rng(seed)
    everything = np.concatenate(bags)
    shapes = {"hidden": (WIDTH, units), "hidden_bias": (units,), "value": (units, 12), "gate": (units, 12), "attention": (12,), "out": (units,), "out_bias": (1,)}
    weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    model = AttentionModel(weights, everything.mean(0), everything.std(0) + 0.01)
    first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for chosen in np.split(order, range(batch, len(order), batch)):
            starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            gradients = model.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen])
            step += 1
            for k, g in gradients.items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = 0.003 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return model


@F.pandas_udf(BinaryType())
def passage_vectors(texts: pd.Series) -> pd.Series:
    """Encoded passages of each text as half-precision numbers; of a long text, evenly spaced ones."""

    def some(text: str | None) -> bytes:
        passages = encode((text or "").encode())
        return passages[:: -(-len(passages) // MOST_TRAINING_PASSAGES)].astype(np.float16).tobytes()

    return texts.map(some)


def train_quality_model(docs: DataFrame, labels: DataFrame, most_documents: int = 4000) -> AttentionModel | None:
    """Fit the classifier to at most ``most_documents`` labelled documents, and 32 passages of each.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are ignored, and the mean counts where a document has several.  The
    sample is drawn by a hash of the id and is the only data the caller's process
    holds.  Returns None where no labelled document has a text.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    texts = docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id")
    found = texts.select("doc_id", "label", passage_vectors("text").alias("passages")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r.doc_id, r.passages))
    bags = [np.frombuffer(r.passages, np.float16).reshape(-1, WIDTH).astype(np.float32) for r in found]
    return fit(bags, np.array([r.label for r in found]))


def quality_scorer(model: AttentionModel | None):
    """A column function: the score (0 to 1, higher is better) of a text column.

    Null and empty texts are scored as an empty passage.  Without a model every
    text scores 1: nothing is known against it.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(model.forward(encode((text or "").encode()), np.array([0]))["score"][0])).astype("float64")

    return score if model else lambda column: F.lit(1.0)
