"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from how it is written: the kinds
of characters, word lengths and repetition. A gated attention layer learns from document
labels alone which passages matter, and the attention-weighted sum of the encoded passages
is scored. Memory holds one document's passages at a time, whatever its length.

Null and empty texts are one empty passage. Every row is scored, repeated ones too. Without
labelled rows of both kinds, every score is 1."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fundmart.llm.training import labelled_sample

PASSAGE_WORDS = 100
#: Kinds of characters whose share of a passage is measured.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-", b"!", b"|",
         b"#$%&*^~=_", b"@/\\+()[]{}<>")
N_FEATURES = len(KINDS) + 5


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of a text."""
    words = (text or "").split() or [""]
    rows = []
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at:at + PASSAGE_WORDS]
        raw, n = "".join(part).encode(), len(part)
        size = max(1, len(raw))
        shares = [1 - len(raw.translate(None, kind)) / size for kind in KINDS]
        repeated = sum(map(eq, part, part[1:])) / n
        rows.append((*shares, 1 - sum(shares), len(set(part)) / n, repeated, min(size / n / 10, 4), n / PASSAGE_WORDS))
    return np.array(rows, np.float32)


class AttentionModel:
    """Encoder, gated attention and score; fitted by Adam on whole bags."""

    def __init__(self, seed: int = 0, encoded: int = 12, gates: int = 6) -> None:
        rng = np.random.default_rng(seed)
        shape = {"encode": (N_FEATURES, encoded), "encode_bias": (encoded,), "value": (encoded, gates),
                 "gate": (encoded, gates), "attend": (gates,), "score": (encoded,), "bias": (1,)}
        self.p = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("attend", "score") else np.zeros(s))
                  .astype(np.float32) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
        """Bags are runs of rows of ``x`` that begin at ``starts``."""
        p = self.p
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        value, gate = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        logit = (value * gate) @ p["attend"]
        e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, value, gate, a, z, 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["bias"], -30, 30)))

    def fit(self, bags: list[np.ndarray], labels: list[int], *, steps: int = 400, rate: float = 0.02,
            decay: float = 1e-3) -> None:
        x, y = np.concatenate(bags), np.array(labels, np.float32)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-2
        x = (x - self.mean) / self.scale
        sizes = np.array([len(b) for b in bags])
        starts, p = np.r_[0, np.cumsum(sizes)[:-1]], self.p
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            h, value, gate, a, z, out = self.forward(x, starts, sizes)
            d_out = (out - y) / len(y)
            d_z = np.repeat(d_out[:, None] * p["score"], sizes, 0)
            d_a = (d_z * h).sum(1)
            d_logit = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
            d_value = d_logit[:, None] * p["attend"] * gate * (1 - value ** 2)
            d_gate = d_logit[:, None] * p["attend"] * value * gate * (1 - gate)
            d_h = (a[:, None] * d_z + d_value @ p["value"].T + d_gate @ p["gate"].T) * (1 - h ** 2)
            slopes = {"encode": x.T @ d_h, "encode_bias": d_h.sum(0), "value": h.T @ d_value, "gate": h.T @ d_gate,
                      "attend": (value * gate).T @ d_logit, "score": z.T @ d_out, "bias": d_out.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(b) for b in bags])
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self.forward(x, np.r_[0, np.cumsum(sizes)[:-1]], sizes)[-1].astype(np.float64)


def score_documents(docs: DataFrame, labels: DataFrame, *, rows_per_label: int = 3000, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """All columns of ``docs`` and ``quality_score`` from 0 to 1.

    The model is fitted on at most ``rows_per_label`` labelled documents of each kind."""
    sample = labelled_sample(docs, labels, label_col, rows_per_label, id_col=id_col, text_col=text_col)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "bag": [passages(t).tobytes() for t in batch["text"]]})

    rows = [(r.label, bytes(r.bag)) for r in sample.mapInPandas(encode, "label int, bag binary").toLocalIterator()]
    rows.sort()  # the same sample gives the same model, however Spark delivers it
    model = None
    if {label for label, _ in rows} == {0, 1}:
        model = AttentionModel()
        model.fit([np.frombuffer(bag, np.float32).reshape(-1, N_FEATURES) for _, bag in rows], [y for y, _ in rows])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = np.ones(len(batch))
            for at in range(0, len(batch) if shared.value else 0, 256):
                out[at:at + 256] = shared.value.scores([passages(t) for t in batch.iloc[at:at + 256]])
            yield pd.Series(out)

    return docs.withColumn("quality_score", quality(F.col(text_col).cast("string")))
