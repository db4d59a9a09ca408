"""Groups of spelling variants: rare words beside common ones that differ in one letter.

If two words differ by one letter, either the first or the second half of one of them
stands unchanged in the other. Words are dealt to tasks by these halves. A task holds its
words as an index of all their suffixes in order (an FM-index), once from left to right and
once from right to left: a word's half is matched exactly as a range of suffixes, which is
then extended across the other half with one error. No two words are compared directly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.joins import broadcast_if_small
from lakeworks.session import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
#: Different words counted by a task before it passes the counts on.
COUNTED_WORDS = 500_000
#: Words indexed together; a group of words that share a half is divided beyond the second number.
CHUNK_WORDS, GROUP_WORDS = 50_000, 500_000
#: Open searches that are extended together.
SEARCHES_AT_ONCE = 50_000

#: Letters stay, with A-Z lower-cased; the rest separates words. Characters beyond U+00FF arrive as "?".
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_words(min_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= min_letters]
            words, numbers = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return run


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for runs of Latin letters (A-Z lower-cased, U+00C0 to U+00FF as they are) in all texts."""
    counts = docs.select("text").mapInArrow(_count_words(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class SuffixIndex:
    """FM-index over distinct words, each ended by a delimiter; patterns are matched from their ends.

    A range of suffixes that start with a pattern is a pair of row numbers. Suffixes are
    compared up to the delimiter only.
    """

    def __init__(self, words: list[bytes]):
        self.letters = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        size = len(self.letters)
        self.lengths = np.array([len(word) for word in words])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        order = self._sorted_suffixes()
        before = np.append(0, self.letters[:-1])[order]
        self.words = np.searchsorted(self.starts, order[before == 0])
        self.rows = size + 1
        self.steps = np.sort(before * self.rows + np.arange(size))
        self.alphabet = np.unique(self.letters)[1:]

    def _sorted_suffixes(self) -> np.ndarray:
        """Places of the text in the order of their suffixes, by doubling the letters compared; ties by place."""
        size, step = len(self.letters), 8
        left = np.repeat(self.starts + self.lengths, self.lengths + 1) - np.arange(size)
        padded = np.append(self.letters, np.zeros(step, np.int64)).astype(np.uint64)
        keys = np.zeros(size, np.uint64)
        for place in range(step):
            keys = keys << np.uint64(8) | np.where(left > place, padded[place : place + size], np.uint64(0))
        ranks = np.unique(keys, return_inverse=True)[1]
        while step <= left.max():
            later = np.where(left >= step, ranks[np.minimum(np.arange(size) + step, size - 1)] + 1, 0)
            ranks = np.unique(ranks * (size + 1) + later, return_inverse=True)[1]
            step *= 2
        return np.argsort(ranks, kind="stable")

    def extend(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The bound of a range once ``letter`` is put before its pattern."""
        return np.searchsorted(self.steps, letter * self.rows + row)

    def near(self, asking: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asking word and another that differ by one letter before the last ``exact`` letters."""
        low, high = np.zeros(len(asking), np.int64), np.full(len(asking), int(len(self.words)))
        left, open_, found = self.lengths[asking].copy(), np.arange(len(asking)), []
        matched = 0
        while len(open_):
            failing = open_[exact[open_] <= matched]
            if len(failing):
                found.append(self._with_error(asking, failing, left[failing], low[failing], high[failing]))
            open_ = open_[left[open_] > 0]
            left[open_] -= 1
            letter = self.letters[self.starts[asking[open_]] + left[open_]]
            low[open_], high[open_] = self.extend(letter, low[open_]), self.extend(letter, high[open_])
            open_ = open_[high[open_] - low[open_] > 1]  # only the word itself ends like this
            matched += 1
        pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        return asking[pairs // len(self.lengths)], pairs % len(self.lengths)

    def _with_error(self, asking: np.ndarray, number: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Complete words reached with an error at this place: number of the search * words + word."""
        order = np.argsort(low)
        number, left, low, high = number[order], left[order], low[order], high[order]
        letters = self.alphabet[:, None]
        lows, highs = self.extend(letters, low), self.extend(letters, high)
        letter, search = np.nonzero(highs > lows)
        low_, high_, left_ = lows[letter, search], highs[letter, search], left[search]
        expected = self.letters[self.starts[asking[number[search]]] + left_ - 1]
        other = (left_ > 0) & (expected != self.alphabet[letter])
        more = left > 0
        states = [  # one letter too many in the index, another letter, one too few
            np.concatenate(parts)
            for parts in (
                (number[search], number[search][other], number[more]),
                (left_, left_[other] - 1, left[more] - 1),
                (low_, low_[other], low[more]),
                (high_, high_[other], high[more]),
            )
        ]
        found = []
        while len(states[0]):
            number, left, low, high = states
            ended = left == 0
            first, last = self.extend(0, low[ended]), self.extend(0, high[ended])
            whole = last > first
            found.append(number[ended][whole] * len(self.lengths) + self.words[first[whole]])
            number, left, low, high = (s[~ended] for s in states)
            letter = self.letters[self.starts[asking[number]] + left - 1]
            low, high = self.extend(letter, low), self.extend(letter, high)
            states = [s[high > low] for s in (number, left - 1, low, high)]
        return np.concatenate([np.zeros(0, np.int64), *found])


def neighbours(words: list[bytes], backwards: bool, asks: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asking word and an indexed one that differ by one letter outside the exact half.

    From left to right the first half is exact. From right to left it is the second, and
    words that share the first half as well are left out, as the other way finds them.
    """
    index = SuffixIndex(words if backwards else [word[::-1] for word in words])
    half = index.lengths // 2
    exact = index.lengths - half if backwards else half
    found = [(np.zeros(0, np.int64),) * 2]
    searches = np.flatnonzero(asks)
    for at in range(0, len(searches), SEARCHES_AT_ONCE):
        part = searches[at : at + SEARCHES_AT_ONCE]
        found.append(index.near(part, exact[part]))
    word, other = (np.concatenate(side) for side in zip(*found))
    keep = (word != other) & indexed[other]
    word, other = word[keep], other[keep]
    if backwards:
        same = np.arange(len(word))
        for place in range(int(half.max(initial=0))):
            going_on = half[word[same]] > place
            done, rest = same[~going_on], same[going_on]
            equal = index.letters[index.starts[word[rest]] + place] == index.letters[index.starts[other[rest]] + np.minimum(place, index.lengths[other[rest]])]
            same = np.append(done, rest[equal])
        word, other = np.delete(word, same), np.delete(other, same)
    return word, other


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task function over sorted groups: per asking word, its number of neighbours and the commonest."""
    held: list[tuple] = []
    keys = ("backwards", "half", "block")

    def result(rows: list[tuple]) -> pa.RecordBatch:
        # A word comes once for each half that it shares with words of other lengths.
        merged: dict[str, list] = {}
        for *_, word, n, asks, indexed in rows:
            entry = merged.setdefault(word, [n, False, False])
            entry[1] |= asks
            entry[2] |= indexed
        names = sorted(merged)
        n, asks, indexed = (np.array(column) for column in zip(*(merged[name] for name in names)))
        word, other = neighbours([name.encode("latin-1") for name in names], rows[0][0], asks.astype(bool), indexed.astype(bool))
        best = np.lexsort((other, -n[other], word))
        word, other = word[best], other[best]
        word, first, count = np.unique(word, return_index=True, return_counts=True)
        columns = [
            pa.array([names[i] for i in word], pa.string()),
            pa.array(count, pa.int64()),
            pa.array([names[i] for i in other[first]], pa.string()),
            pa.array(n[other[first]], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in (*keys, "divided", "word", "n", "asks", "indexed"))):
            # Blocks of a divided half are indexed alone, as their words may also come with other halves.
            full = held and (len(held) >= CHUNK_WORDS or row[3] or held[-1][3])
            if held and (row[0] != held[-1][0] or full and row[:3] != held[-1][:3]):
                yield result(held)
                held = []
            held.append(row)
    if held:
        yield result(held)


def _dealt_by_half(words: DataFrame) -> DataFrame:
    """Each word once for every half that it may share with a word at most one letter longer or shorter.

    ``asks`` marks the word's own half. A half that very many words share is divided into
    blocks: each word is indexed in one of them and asks in all.
    """
    n = F.char_length("word")
    half = F.floor(n / 2).cast("int")
    way = lambda backwards, size, own: F.struct(
        F.lit(backwards).alias("backwards"),
        (F.right("word", size) if backwards else F.left("word", size)).alias("half"),
        (size == own).alias("asks"),
    )
    shorter = F.floor((n - 1) / 2).cast("int")
    ways = F.array(
        way(False, shorter, half), way(False, shorter + 1, half), way(True, half, n - half), way(True, half + 1, n - half)
    )
    rows = materialize(words.select("word", "n", F.explode(ways).alias("way")).select("word", "n", "way.*"))
    large = rows.groupBy("backwards", "half").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > GROUP_WORDS)
    large = materialize(large.select("backwards", "half", F.ceil(F.col("size") / GROUP_WORDS).cast("int").alias("blocks")))
    rows = rows.join(broadcast_if_small(large), ["backwards", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("indexed", F.pmod(F.xxhash64("word"), "blocks") == F.col("block"))
    return rows.filter("asks or indexed").withColumn("divided", F.col("blocks") > 1)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached by following ``form`` from each word that has one.

    Each pass doubles the steps taken. Counts at least double from word to form, so chains
    are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts, as ``word_counts`` finds them.

    Words are near if they differ by exactly one inserted, deleted or replaced letter;
    ``n_near`` counts them. The form is the commonest near word (of equal ones the first by
    code point) if that occurs at least twice as often as the word, else null. The root is
    where following forms ends, the word itself if it has no form. Null texts have no words.
    """
    words = materialize(word_counts(docs, min_letters, min_count))
    keys = ["backwards", "half", "block"]
    dealt = _dealt_by_half(words).select(*keys, "divided", "word", "n", "asks", "indexed")
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _find, "word string, n_near long, form string, form_n long"
    )
    commonest = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), commonest.alias("best"))
    has_form = -F.col("best.less") >= 2 * F.col("n")
    listed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(listed.filter(F.col("form").isNotNull()))
    return listed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
