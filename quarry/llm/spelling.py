"""Groups spelling variants of words: pairs of words one edit apart, found in a bidirectional FM-index.

Of two words one edit apart, one has the first or the second half of the other unchanged. So a word is searched
for twice: either half is matched exactly, then the match is extended across the other half, where one error is
allowed. A match is a range of suffix ranks, and an index over the words, each between delimiters, extends it by a letter
in either direction without touching the words themselves.

A half has at least three letters, so words that can match share their first or last three letters. Spark brings words
together by these, several such groups in one index of bounded size. A larger group is cut into several
indexes, each of which all words of the group are searched in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scans import written

#: Words of an index, about, and words that are searched for together.
WORDS, QUERIES = 1 << 16, 1 << 11
#: Different words that a task counts before it hands the counts on.
COUNTED = 1 << 19
#: What each byte of Latin-1 stands for in words: letters (U+00C0 to U+00FF as they are) count, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of the letters A to Z, in lower case, and U+00C0 to U+00FF, as Latin-1."""
    return text.encode("latin-1", "replace").translate(WORD_BYTES).split()


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all words of at least that many letters. Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in counts], "n": pa.array(counts.values(), pa.int64())},
                                              pa.schema({"word": pa.string(), "n": pa.int64()}))
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                counts.update([w for w in words_of(body or "") if len(w) >= least_length])
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Side:
    """Extends ranges of suffix ranks by a letter in front: a wavelet matrix over the letters that precede the suffixes."""

    def __init__(self, words: list[np.ndarray], letters: int):
        """``words`` are sorted letter codes from 1 up; 0 is the delimiter."""
        ends = np.cumsum([0] + [len(w) + 1 for w in words])
        text = np.zeros(ends[-1] + 1, np.int64)
        text[np.setdiff1d(np.arange(len(text)), ends)] = np.concatenate(words)
        before = np.roll(text, 1)[self.sorted_suffixes(text, ends)]
        self.bits = int(letters).bit_length()
        self.zeros = np.empty((self.bits, len(text) + 1), np.int64)
        rest, codes, first = before, np.arange(letters + 1), np.zeros(letters + 1, np.int64)
        for level in range(self.bits):
            one = rest >> (self.bits - 1 - level) & 1 == 1
            self.zeros[level, 0] = 0
            np.cumsum(~one, out=self.zeros[level, 1:])
            rest = np.concatenate([rest[~one], rest[one]])
            first = self.step(level, first, codes >> (self.bits - 1 - level) & 1 == 1)
        counts = np.bincount(text, minlength=letters + 1)
        self.shift = np.cumsum(counts) - counts - first
        self.size = len(text)

    @staticmethod
    def sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the suffixes start, in order. Delimiters rank as their words do, the one at the very end first."""
        rank = text + len(ends)
        rank[ends] = np.append(np.arange(1, len(ends)), 0)
        width = 1
        while True:
            following = np.zeros_like(rank)
            following[:-width] = rank[width:]
            key = rank * (rank.max() + 1) + following
            order = np.argsort(key, kind="stable")
            ranks = np.cumsum(np.concatenate([[0], np.diff(key[order]) > 0]))
            if ranks[-1] == len(text) - 1:
                return order
            rank = np.empty_like(rank)
            rank[order] = ranks
            width *= 2

    def step(self, level: int, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        zeros = self.zeros[level]
        return np.where(one, zeros[-1] + at - zeros[at], zeros[at])

    def extend(self, low: np.ndarray, high: np.ndarray, other: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ranges after one more letter, and where they begin on the other side of the index."""
        for level in range(self.bits):
            one = letter >> (self.bits - 1 - level) & 1 == 1
            other = other + np.where(one, self.zeros[level][high] - self.zeros[level][low], 0)
            low, high = self.step(level, low, one), self.step(level, high, one)
        return low + self.shift[letter], high + self.shift[letter], other

    def letters(self, low: np.ndarray, high: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that extends each range: the range it belongs to, the letter, and the extended range."""
        of, letter = np.arange(len(low)), np.zeros(len(low), np.int64)
        for level in range(self.bits):
            zeros = self.zeros[level][high] - self.zeros[level][low]
            some = [np.flatnonzero(zeros > 0), np.flatnonzero(high - low > zeros)]
            ones = np.repeat([False, True], [len(some[0]), len(some[1])])
            pick = np.concatenate(some)
            of, letter = of[pick], letter[pick] * 2 + ones
            other = other[pick] + np.where(ones, zeros[pick], 0)
            low, high = self.step(level, low[pick], ones), self.step(level, high[pick], ones)
        real = letter > 0
        low, high = low + self.shift[letter], high + self.shift[letter]
        return tuple(x[real] for x in (of, letter, low, high, other))


class WordIndex:
    """A bidirectional FM-index over different words in sorted order."""

    def __init__(self, words: list[str]):
        self.words = words
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(text, return_inverse=True)
        parts = np.split(codes.astype(np.int64) + 1, np.cumsum([len(w) for w in words])[:-1])
        backwards = [parts[i][::-1] for i in sorted(range(len(words)), key=lambda i: words[i][::-1])]
        self.left, self.right = Side(parts, len(self.alphabet)), Side(backwards, len(self.alphabet))

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter codes of all words in a row, and where each begins and how long it is. Unknown letters have the code -1."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        lengths = np.array([len(w) for w in words])
        return np.where(self.alphabet[at] == text, at + 1, -1), np.cumsum(lengths) - lengths, lengths

    def one_error(self, words: list[str], rightwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word's place in ``words`` and of an indexed word one edit apart from it.

        The first half is matched exactly, then the match is extended to the right with one error; or the second half
        is, and the match is extended to the left.
        """
        codes, starts, lengths = self.codes(words)
        side = self.right if rightwards else self.left
        exact = lengths // 2 if rightwards else lengths - lengths // 2

        def letter(q: np.ndarray, at: np.ndarray) -> np.ndarray:
            """The next letter of each word in the direction of the search; after the last, the delimiter."""
            inside = at < lengths[q]
            place = np.where(inside, at if rightwards else lengths[q] - 1 - at, 0)
            return np.where(inside, codes[starts[q] + place], 0)

        def extended(q, at, low, high, other) -> list[np.ndarray]:
            next_ = letter(q, at)
            known = np.flatnonzero(next_ >= 0)
            q, at = q[known], at[known]
            low, high, other = side.extend(low[known], high[known], other[known], next_[known])
            some = np.flatnonzero(high > low)
            return [x[some] for x in (q, at + 1, low, high, other)]

        q, nothing = np.arange(len(words)), np.zeros(len(words), np.int64)
        low, high, other = side.extend(nothing, nothing + side.size, nothing, nothing)
        state, wrong = [q, nothing, low, high, other], []
        while len(state[0]):
            q, at, *_ = free = [x[state[1] >= exact[state[0]]] for x in state]
            of, found, *ranges = side.letters(*free[2:])
            replaced = (at[of] < lengths[q[of]]) & (found != letter(q[of], at[of]))
            wrong.append([q[of], at[of], *ranges])  # a letter more
            wrong.append([x[replaced] for x in (q[of], at[of] + 1, *ranges)])
            wrong.append([x[at < lengths[q]] for x in (q, at + 1, *free[2:])])  # a letter less
            state = extended(*[x[state[1] < lengths[state[0]]] for x in state])
        state, done = [np.concatenate(x) for x in zip(*wrong)], [np.zeros((2, 0), np.int64)]
        while len(state[0]):
            q, at, low, _, other = state = extended(*state)
            whole = at > lengths[q]
            done.append(np.array([q, (other if rightwards else low) - 1])[:, whole])
            state = [x[~whole] for x in state]
        q, word = np.unique(np.concatenate(done, axis=1), axis=1)
        return q, word


def near_words(rows: pa.Table) -> pa.Table:
    """For words of one index the number of near ones, and of these the most frequent.

    ``rows`` has ``word`` and ``n``, ``first``, whether it is here for its first letters or its last, and ``held``, whether
    the index holds it or it is only searched for.
    """
    words = sorted(set(rows["word"].to_pylist()))
    place = {w: i for i, w in enumerate(words)}
    at = np.array([place[w] for w in rows["word"].to_pylist()])
    n = np.empty(len(words), np.int64)
    n[at] = rows["n"].to_numpy()
    first, held = (rows[c].to_numpy() for c in ("first", "held"))
    index, out = WordIndex(words), []
    for rightwards in (True, False):
        here = np.zeros(len(words), bool)
        here[at[(first == rightwards) & held]] = True
        asked = np.unique(at[first == rightwards])
        for some in (asked[i:i + QUERIES] for i in range(0, len(asked), QUERIES)):
            q, near = index.one_error([words[i] for i in some], rightwards)
            q, near = some[q[here[near]]], near[here[near]]
            if not rightwards:  # the other search finds those with an equal first half
                new = [not words[b].startswith(words[a][:len(words[a]) // 2]) for a, b in zip(q.tolist(), near.tolist())]
                q, near = q[new], near[new]
            order = np.lexsort((near, -n[near], q))
            of, begin, count = np.unique(q[order], return_index=True, return_counts=True)
            best = near[order][begin]
            out.append(pa.table({"word": [words[i] for i in of], "n_near": count, "best": [words[i] for i in best], "best_n": n[best]},
                                pa.schema({"word": pa.string(), "n_near": pa.int64(), "best": pa.string(), "best_n": pa.int64()})))
    return pa.concat_tables(out)


def roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from each ``word`` to the last one, ``root``. Each round doubles how far a row has come."""
    reached = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if further.filter("moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(counts: DataFrame, least_length: int = 6, times: int = 5) -> DataFrame:
    """For each ``word`` of ``counts``, which also has ``n``, the form of which it may be a misspelling.

    Two words are near if one becomes the other by inserting, deleting or replacing one letter. ``n_near`` counts the near
    words, ``form`` is the most frequent of them (of equal ones the first in code-point order), provided that it is at
    least ``times`` as frequent as the word, and ``form_n`` is its ``n``. ``root`` is where following the forms ends, the word
    itself if it has none. Words with fewer than ``least_length`` letters, at least 2, and nulls are left out; rows with
    the same word are added up.
    """
    shared = least_length // 2
    words = written(counts.filter(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    sides = words.select("word", "n", F.explode(F.array(F.lit(True), F.lit(False))).alias("first")) \
        .withColumn("letters", F.when(F.col("first"), F.left("word", F.lit(shared))).otherwise(F.right("word", F.lit(shared))))
    groups = sides.groupBy("first", "letters").agg(F.count(F.lit(1)).alias("rows"))
    indexes = max(1, -(-2 * words.count() // WORDS))
    parts = F.ceil(F.col("rows") / WORDS).cast("int")
    dealt = sides.join(groups, ["first", "letters"]).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("word", "n", "first", (F.pmod(F.xxhash64("word"), parts) == F.col("part")).alias("held"),
                F.when(parts == 1, F.struct(F.pmod(F.xxhash64("letters", "first"), F.lit(indexes)).alias("at"), F.lit("").alias("letters"), F.lit(0).alias("part")))
                .otherwise(F.struct(F.lit(-1).cast("long").alias("at"), F.col("letters"), F.col("part"))).alias("index"))
    near = dealt.groupBy("index").applyInArrow(near_words, "word string, n_near long, best string, best_n long") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top"))
    common = -F.col("top.less") >= times * F.col("n")
    linked = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("top.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("top.less")).alias("form_n")), "word-forms")
    return linked.join(roots(linked.filter("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
