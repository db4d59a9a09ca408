"""Ranked lexical search of many queries over a corpus, with exact results.

Texts are read once into vectors of query terms. Each batch of vectors is then a small
index of its own: the posting list of a term is clustered by the similarity of its
documents into blocks, and each block keeps the largest contribution of every term among
its documents. The sum of these over a query's terms bounds the score of all documents in
the block, so a block is skipped only if none of them can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import materialize, read_named

BEST = 50
#: Queries that share one pass over the vectors; their terms and result lists are held by every task.
QUERIES_AT_ONCE = 1000
#: Documents in a block of a posting list, on average.
BLOCK_DOCUMENTS = 32
#: Documents searched first, for scores that the best of all documents must reach.
PRIMING_DOCUMENTS = 4000
#: Random directions onto which vectors are projected to compare documents.
DIRECTIONS = 16
MERGE_GROUPS = 32

#: ASCII letters and digits and all bytes of other characters stay, with A-Z lower-cased; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _count_terms(numbers: dict[bytes, int]):
    """Arrow task function: how many terms a text has, and how often each of the numbered ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
            offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate([*x, np.zeros(0, np.int32)])) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class BatchIndex:
    """Term vectors of some documents, and posting lists in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        """``terms`` and ``scores`` of document i lie from ``starts[i]`` up to ``starts[i + 1]``."""
        self.ids, self.starts, self.terms, self.scores, self.n_terms = ids, starts, terms, scores, n_terms
        self.lengths = np.diff(starts)
        owner = np.repeat(np.arange(len(ids)), self.lengths)
        order = np.argsort(terms, kind="stable")
        self.postings, self.lists = owner[order], np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.peaks = np.zeros(n_terms, np.int64)
        np.maximum.at(self.peaks, terms, scores)
        directions = np.random.default_rng(11).standard_normal((n_terms, DIRECTIONS), np.float32)
        self.sketches = np.zeros((len(ids), DIRECTIONS), np.float32)
        for column in range(DIRECTIONS):
            self.sketches[:, column] = np.bincount(owner, directions[terms, column] * scores, len(ids))
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-9

    def blocks(self, term: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents sorted by block, where blocks start, and a summary per block.

        Every 32nd document of the list is a centre, and each document joins the centre
        most similar to it. ``columns`` gives the summary's column of each term asked for,
        and -1 for the others.
        """
        docs = self.postings[self.lists[term] : self.lists[term + 1]]
        block = np.zeros(len(docs), np.int64)
        if len(docs) > BLOCK_DOCUMENTS:
            centres = self.sketches[docs[::BLOCK_DOCUMENTS]]
            _, block = np.unique((self.sketches[docs] @ centres.T).argmax(axis=1), return_inverse=True)
            order = np.argsort(block, kind="stable")
            docs, block = docs[order], block[order]
        places = _spans(self.starts[docs], self.lengths[docs])
        column = columns[self.terms[places]]
        asked = np.flatnonzero(column >= 0)
        maxima = np.zeros((block[-1] + 1, columns.max() + 1), np.int64)
        rows = np.repeat(block, self.lengths[docs])[asked]
        np.maximum.at(maxima, (rows, column[asked]), self.scores[places[asked]])
        return docs, np.searchsorted(block, np.arange(block[-1] + 2)), maxima

    def score(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of documents for the query whose terms are marked in ``wanted``."""
        places = _spans(self.starts[docs], self.lengths[docs])
        totals = np.append(0, np.cumsum(np.where(wanted[self.terms[places]], self.scores[places], 0)))
        ends = np.cumsum(self.lengths[docs])
        return totals[ends] - totals[ends - self.lengths[docs]]


class Ranking:
    """The best documents found so far for one query, and the score that others must reach."""

    def __init__(self, terms: np.ndarray, floor: int, k: int):
        self.terms, self.floor, self.k = terms, floor, k
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.floor
        self.docs, self.scores = np.append(self.docs, docs[enough]), np.append(self.scores, scores[enough])
        if len(self.docs) > self.k:
            best = np.lexsort((ids[self.docs], -self.scores))[: self.k]
            self.docs, self.scores = self.docs[best], self.scores[best]
            self.floor = int(self.scores[-1])


def search_batch(index: BatchIndex, queries: list[np.ndarray], floors: list[int], k: int) -> list[Ranking]:
    """The ``k`` best documents of the batch for each query, of those with scores from its floor on.

    A query walks the lists of its terms until the terms left could not lift a document to
    the floor even with their largest contributions. Rare terms come first.
    """
    rankings = [Ranking(terms, max(floor, 1), k) for terms, floor in zip(queries, floors)]
    walks: dict[int, list[int]] = {}
    for number, ranking in enumerate(rankings):
        peaks = index.peaks[ranking.terms]
        order = np.argsort(peaks)
        for term in ranking.terms[order[np.cumsum(peaks[order]) >= ranking.floor]].tolist():
            walks.setdefault(term, []).append(number)
    seen = np.zeros((len(queries), len(index.ids)), bool)
    wanted = np.zeros(index.n_terms, bool)
    sizes, columns = np.diff(index.lists), np.full(index.n_terms, -1)
    for term in sorted((t for t in walks if sizes[t]), key=lambda t: sizes[t]):
        asked = np.unique(np.concatenate([rankings[number].terms for number in walks[term]]))
        columns[asked] = np.arange(len(asked))
        docs, starts, maxima = index.blocks(term, columns)
        for number in walks[term]:
            ranking = rankings[number]
            bounds = maxima[:, columns[ranking.terms]].sum(axis=1)
            open_blocks = np.flatnonzero(bounds >= ranking.floor)
            if not len(open_blocks):
                continue
            chosen = docs[_spans(starts[open_blocks], starts[open_blocks + 1] - starts[open_blocks])]
            chosen = chosen[~seen[number, chosen]]
            seen[number, chosen] = True
            wanted[ranking.terms] = True
            ranking.add(chosen, index.score(chosen, wanted), index.ids)
            wanted[ranking.terms] = False
        columns[asked] = -1
    return rankings


def _search(queries: list[np.ndarray], floors: list[int], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Arrow task function over vectors: query number, document and score of each batch's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            starts = batch["terms"].offsets.to_numpy().astype(np.int64)
            terms, counts = (batch[name].values.to_numpy()[starts[0] : starts[-1]] for name in ("terms", "counts"))
            starts = starts - starts[0]
            length = 50 + 50 * sizes * n_docs // n_words
            tf = counts.astype(np.int64)
            scores = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, np.diff(starts))))
            found = search_batch(BatchIndex(ids, starts, terms, scores, len(weights)), queries, floors, k)
            columns = [
                np.repeat(np.arange(len(found), dtype=np.int32), [len(r.docs) for r in found]),
                np.concatenate([ids[r.docs] for r in found]),
                np.concatenate([r.scores for r in found]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return run


def _best(rows: DataFrame, k: int, *keys) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, numbered from 1 in ``rank``."""
    order = Window.partitionBy("query", *keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _ranked(docs: DataFrame, queries: dict, item_type: str, k: int) -> DataFrame:
    """Search for some queries, given as sets of terms by item id."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    wanted = [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in queries.values()]
    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    vectors = materialize(docs.mapInArrow(_count_terms(numbers), schema)).filter(F.col("n") > 0)
    n_docs, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, df in holding.collect():  # one row per query term at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    run = lambda rows, floors: rows.filter(F.size("terms") > 0).mapInArrow(
        _search(wanted, floors, weights, n_docs, max(n_words, 1), k), "query int, doc_id long, score long"
    )
    floors = [0] * len(wanted)
    primed = _best(run(vectors.limit(PRIMING_DOCUMENTS), floors), k).filter(F.col("rank") == k)
    for row in primed.select("query", "score").collect():
        floors[row["query"]] = row["score"]
    # Each task returns its best of every query; they are merged in groups first, so no task gets them all.
    merged = _best(run(vectors, floors), k, F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))).drop("rank")
    names = spark.createDataFrame(list(enumerate(queries)), f"query int, item_id {item_type}")
    return _best(merged, k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A document scores for each different term of the item by how often it
    holds the term, how rare the term is and how long the document is; only scores above 0
    count, and equal ones are ordered by ``doc_id``. Items and documents without terms
    match nothing. Rows of one ``item_id`` form one item; repeated documents are ranked as
    often as they come; rows with a null id, of either table, are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    items = items.filter(F.col("item_id").isNotNull()).select("item_id", "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    groups = max(1, -(-items.count() // QUERIES_AT_ONCE))
    found = None
    for group in range(groups):
        queries: dict[object, set[bytes]] = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            queries.setdefault(item, set()).update(terms_of(text))
        ranked = _ranked(docs, queries, item_type, k) if queries else None
        found = ranked if found is None else found.unionByName(ranked) if ranked else found
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return found


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """Rank the whole table ``documents`` for each item of ``benchmark``."""
    return ranked_search(read_named(spark, root, "documents"), read_named(spark, root, "benchmark"))
