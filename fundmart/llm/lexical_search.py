"""Ranked lexical search with hashed max-sketches.

A term's impact on a document grows with its count there and falls with the document's
length. Each document folds the impacts of all its terms into a sketch: a term is hashed to
a coordinate, and a coordinate holds the largest impact that falls on it. Looking up a
query's terms in the sketches gives an upper bound of its score for many documents at once.
Documents are then scored exactly in the order of their bounds, until no bound reaches the
worst of the best scores found so far. So the result is exact, and few scores are computed.

Queries are held by every task and documents stream past them. Many queries are answered in
blocks, each with a pass of its own.

Terms are runs of ASCII letters and digits and of all other non-ASCII characters; only A to
Z are lower-cased. A document without terms, null or empty, counts in no statistic. A
document with a null id counts in the statistics but is never returned, and rows that repeat
an id are separate documents. Rows that repeat a query's id are one query with the terms of
all; a null query id and a query without terms find nothing."""

from __future__ import annotations

import functools
import heapq
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundmart.llm.ranking import best_rows

#: Coordinates of a sketch. More of them cost memory and give closer bounds.
WIDTH = 1 << 14
#: Documents whose sketches are held at a time.
SLICE = 128
#: Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(FOLD).split()


def term_weight(docs: int, docs_with_term: int) -> int:
    """How much a term counts: more, the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * docs_with_term + 1)))


def _utf8(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


class Queries:
    """Queries with weighted terms, and the best documents seen for each of them."""

    def __init__(self, terms: list[list[bytes]], weights: dict[bytes, int], k: int) -> None:
        self.terms = [{t: weights[t] for t in query} for query in terms]
        self.weights = np.array([w for query in self.terms for w in query.values()], np.int64)
        self.places = np.array([zlib.crc32(t) % WIDTH for query in terms for t in query])
        self.starts = np.cumsum([0] + [len(query) for query in terms[:-1]])
        self.k, self.best = k, [[] for _ in terms]
        # The worst score and id with which a document can still enter the best.
        self.least = np.ones(len(terms), np.int64)
        self.last_id = np.full(len(terms), np.iinfo(np.int64).max)

    def bounds(self, impacts: list[dict[bytes, int]]) -> np.ndarray:
        """For each query and document, a score that the exact one cannot exceed."""
        places = np.array([zlib.crc32(t) % WIDTH for found in impacts for t in found])
        rows = np.repeat(np.arange(len(impacts)), [len(found) for found in impacts])
        sketches = np.zeros((WIDTH, len(impacts)), np.int64)
        np.maximum.at(sketches, (places, rows), np.array([i for found in impacts for i in found.values()], np.int64))
        return np.add.reduceat(sketches[self.places] * self.weights[:, None], self.starts, axis=0)

    def score(self, query: int, impacts: dict[bytes, int]) -> int:
        weights = self.terms[query]
        return sum([weights[t] * impacts[t] for t in weights.keys() & impacts.keys()])

    def offer(self, ids: np.ndarray, impacts: list[dict[bytes, int]]) -> None:
        """Let documents, given by the impacts of their terms, compete for every query."""
        bounds = self.bounds(impacts)
        able = (bounds > self.least[:, None]) | (bounds == self.least[:, None]) & (ids <= self.last_id[:, None])
        for query in np.flatnonzero(able.any(1)):
            rows, best = np.flatnonzero(able[query]), self.best[query]
            for row in rows[np.argsort(-bounds[query, rows], kind="stable")]:
                if bounds[query, row] < self.least[query]:
                    break
                score = self.score(query, impacts[row])
                if score > 0:
                    (heapq.heappush if len(best) < self.k else heapq.heappushpop)(best, (score, -int(ids[row])))
                if len(best) == self.k:
                    self.least[query], self.last_id[query] = best[0][0], -best[0][1]


def impacts_of(terms: list[bytes], n_docs: int, n_terms: int) -> dict[bytes, int]:
    """The impact of each term of a document, given the number of documents and of all their terms."""
    length = 50 + 50 * len(terms) * n_docs // n_terms
    by_count = functools.cache(lambda n: 10 ** 9 * n // (1000 * n + 20 * length))
    return {t: by_count(n) for t, n in Counter(terms).items()}


def _statistics(docs: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have terms, how many terms they have, and how many hold each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in _utf8(batch.column(1)):
                terms = terms_of(text)
                n_docs += bool(terms)
                n_terms += len(terms)
                holding.update(vocabulary.intersection(terms))
        rows = [("docs", None, n_docs), ("terms", None, n_terms), *(("word", t, n) for t, n in holding.items())]
        kinds, words, numbers = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(words, pa.binary()), pa.array(numbers, pa.int64())],
                                         names=["kind", "word", "n"])

    # At most one row for each word of the vocabulary.
    found = docs.mapInArrow(count, "kind string, word binary, n long").groupBy("kind", "word").agg(F.sum("n")).collect()
    totals = {kind: n for kind, word, n in found if word is None}
    return totals.get("docs", 0), totals.get("terms", 0), {bytes(word): n for _, word, n in found if word is not None}


def search(docs: DataFrame, queries: DataFrame, *, k: int = 50, block_chars: int = 4_000_000, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` documents with the highest scores above 0.

    Equal scores are ranked by id. ``block_chars`` is about how much query text one pass over
    the documents holds in memory."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("item_id"),
                           F.col(query_text_col).cast("string").alias("text")).where("item_id is not null")
    blocks = -(-(asked.agg(F.sum(F.char_length("text"))).first()[0] or 1) // block_chars)
    found = [_search_block(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
             for block in range(blocks)]
    all_found = found[0]
    for part in found[1:]:
        all_found = all_found.unionByName(part)
    best = best_rows(all_found, "item_id", [F.desc("score"), F.asc("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents that each task has for each query."""
    terms: dict[int, set[bytes]] = defaultdict(set)
    for item_id, text in asked.collect():
        terms[item_id].update(terms_of((text or "").encode()))
    items = sorted(item for item, words in terms.items() if words)
    if not items:
        return texts.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    n_docs, n_terms, holding = _statistics(texts, frozenset().union(*terms.values()))
    weights = {t: term_weight(n_docs, holding.get(t, 0)) for t in set().union(*terms.values())}
    wanted = [sorted(terms[item]) for item in items]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(wanted, weights, k)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = [(doc_id, words) for doc_id, text in zip(part.column(0).to_pylist(), _utf8(part.column(1)))
                        if doc_id is not None and (words := terms_of(text))]
                if rows:
                    queries.offer(np.array([i for i, _ in rows], np.int64),
                                  [impacts_of(words, n_docs, n_terms) for _, words in rows])
        hits = [(item, -doc, score) for item, best in zip(items, queries.best) for score, doc in best]
        if hits:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)],
                                             names=["item_id", "doc_id", "score"])

    return texts.mapInArrow(match, "item_id long, doc_id long, score long")
