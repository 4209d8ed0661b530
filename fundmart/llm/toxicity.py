"""Toxicity classifier that does not depend on which group a text mentions.

A document is described by the words and word beginnings it contains. Those that occur
mostly in toxic documents enter a logistic regression. Texts that mention a group are then
rewritten with every identity term swapped for another one, and the fit is penalised for
each change of score that the swap causes. So a neutral mention of a group does not count
as toxic, even where toxic training texts mention it more often.

Null and empty texts get the score of a text without any such word. Every row is scored,
repeated ones too. Without labelled rows of both kinds, every score is 0."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fundmart.llm.training import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
#: Beginnings catch the inflected and compound forms of a word.
BEGINNINGS = (4, 6)
#: Terms that name groups of people, to swap with each other.
IDENTITY_TERMS = tuple("""
women men girls boys gay lesbian straight transgender black white asian african american european arab latino
muslim muslims christian christians jewish jews hindu buddhist atheist catholic immigrant immigrants refugee refugees
foreigner foreigners disabled blind deaf elderly old young
frauen männer schwarze weiße muslime christen juden ausländer flüchtlinge behinderte
femmes hommes noirs blancs musulmans chrétiens juifs étrangers réfugiés handicapés
mujeres hombres negros blancos musulmanes cristianos judíos extranjeros refugiados discapacitados
""".split())


def signs(words: Iterable[str]) -> set[str]:
    """Words and, marked by a hyphen, their beginnings."""
    found = set(words)
    return found | {f"{word[:n]}-" for word in found for n in BEGINNINGS if len(word) >= n}


def swapped(words: Iterable[str], terms: tuple[str, ...]) -> set[str]:
    """The words with each identity term replaced by the one half the list further."""
    place = {term: i for i, term in enumerate(terms)}
    return {terms[(place[w] + len(terms) // 2) % len(terms)] if w in place else w for w in words}


@dataclass
class Model:
    bias: float = -math.inf
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        words = set(WORD.findall((text or "").lower()))
        weigh = self.weights
        found = {word for word in words if word in weigh}
        for n in BEGINNINGS:
            found |= {f"{start}-" for start in {word[:n] for word in words if len(word) >= n} & self.starts[n]}
        margin = self.bias + sum(weigh[sign] for sign in sorted(found))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))

    def __post_init__(self) -> None:
        self.starts = {n: {s[:-1] for s in self.weights if s[-1] == "-" and len(s) == n + 1} for n in BEGINNINGS}


def fit(texts: list[tuple[int, str]], *, terms: tuple[str, ...] = IDENTITY_TERMS, max_signs: int = 1500,
        least_documents: int = 4, ridge: float = 0.05, swap_penalty: float = 50.0) -> Model:
    """Fit on (label, text) pairs."""
    rows = [(label, set(WORD.findall(text.lower()))) for label, text in {*texts}]
    toxic, n = Counter(), [sum(label == y for label, _ in rows) for y in (0, 1)]
    if not all(n):
        return Model()
    for label, words in rows:
        if label:
            toxic.update(signs(words))
    toxic = {sign: count for sign, count in toxic.items() if count >= min(least_documents, n[1])}
    clean = Counter()
    for label, words in rows:
        if not label:
            clean.update(sign for sign in signs(words) if sign in toxic)
    odds = {sign: math.log((count + 0.5) / (n[1] + 1)) - math.log((clean[sign] + 0.5) / (n[0] + 1))
            for sign, count in toxic.items()}
    # Frequent signs of toxicity come first: ranked by their share of the evidence.
    ranked = sorted((s for s in odds if odds[s] > 1), key=lambda s: (-odds[s] * toxic[s], s))[:max_signs]
    column = {sign: i for i, sign in enumerate(ranked, 1)}

    def row(words: set[str]) -> np.ndarray:
        x = np.zeros(len(column) + 1, np.float32)
        x[0] = 1
        x[[column[s] for s in signs(words) if s in column]] = 1
        return x

    x = np.stack([row(words) for _, words in rows])
    y = np.array([label for label, _ in rows], np.float32)
    named = set(terms)
    moved = [row(words) - row(swapped(words, terms)) for _, words in rows if not named.isdisjoint(words)]
    penalty = np.diag(np.r_[1e-3, np.full(len(column), ridge)]).astype(np.float32)
    if moved:
        change = np.stack(moved)
        penalty += swap_penalty * change.T @ change
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(12):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return Model(float(w[0]), {sign: float(w[i]) for sign, i in column.items() if w[i] != 0})


def score_documents(docs: DataFrame, labels: DataFrame, *, rows_per_label: int = 3000, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic", **options) -> DataFrame:
    """All columns of ``docs`` and ``toxicity`` from 0 to 1.

    The model is fitted on at most ``rows_per_label`` labelled documents of each kind."""
    sample = labelled_sample(docs, labels, label_col, rows_per_label, id_col=id_col, text_col=text_col)
    model = docs.sparkSession.sparkContext.broadcast(fit([(r.label, r.text) for r in sample.toLocalIterator()], **options))

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.value.score, na_action=None).astype("float64")

    return docs.withColumn("toxicity", toxicity(F.col(text_col).cast("string")))
