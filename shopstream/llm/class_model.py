"""Language-model scores from a class-based bigram model.

All but rare words are put into classes by exchange clustering: each word moves
to the class that raises the likelihood of the class bigrams most, until few words
move. The commonest words start, one by one; then all words move in rounds, each
against the classes of the round before. Rare words get a class by their last
letters, so that unseen words have one as well. A text's probability is the product of class transitions
and of word emissions within classes; the emissions keep some mass for unseen words.

Word counts grow with the corpus, so they are never collected: only the commonest
are broadcast, and each document's other words meet their counts in a join. Of
each clustered word, every task holds the class, and bigram counts stay a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import BYTE_VALUES, LOWER, as_bytes, packed, prefix_sums, slices, span_prints, split_words, stored

#: Words that start the exchange clustering, its classes and passes, and the classes by last letters.
CORE, CLASSES, EXCHANGES, ENDINGS = 2_000, 48, 6, 32
#: All words that occur this often are clustered, and the rounds in which they move.
OFTEN, ROUNDS = 50, 5
#: Words whose counts every task holds.
LOCAL_WORDS = 200_000
#: Rows that a task counts at once: equal ones among them leave it as one.
COUNTED = 1 << 19
#: The token that ends a text, and the class of it alone.
END = np.uint64(0x0E0F0E0F0E0F0E0F)
END_CLASS = CLASSES + ENDINGS
ALL_CLASSES = END_CLASS + 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's print and ending class, with the end token after every text's words, and the bounds."""
    words = split_words(texts, lower=True)
    sums = prefix_sums(BYTE_VALUES[LOWER[packed(texts)[0]]])
    endings = span_prints(sums, np.maximum(words.ends - 3, words.starts), words.ends) % np.uint64(ENDINGS)
    prints = np.insert(words.prints, words.firsts[1:], END)
    classes = np.insert(endings.astype(np.int64) + CLASSES, words.firsts[1:], END_CLASS)
    return prints, classes, words.firsts + np.arange(len(words.firsts))


@dataclass
class Lookup:
    """Values of some words, found by binary search."""

    prints: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, prints: np.ndarray, values: np.ndarray) -> Lookup:
        order = np.argsort(prints)
        return cls(prints[order], values[order])

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is listed, and its value (anything if not)."""
        if not len(self.prints):
            return np.zeros(len(prints), bool), np.zeros(len(prints), np.int64)
        at = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        return self.prints[at] == prints, self.values[at]


def gathered(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of several parts put together, until they have COUNTED rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= COUNTED:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, times) of each distinct token."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, classes in gathered(tokens(batch["text"])[:2] for batch in slices(batches)):
            words, first, times = np.unique(prints, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(classes[first]), pa.array(times)], ["word", "ending", "times"])

    counts = texts.mapInArrow(count, "word long, ending long, times long")
    return counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times"))


def count_pairs(texts: DataFrame, lookup: Lookup) -> DataFrame:
    """(first, second, times) of each bigram; a text's first token follows an end token.

    Listed words are numbered from ALL_CLASSES on; other tokens stand as their class.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lookup)

    def pairs_of(text: pa.Array) -> tuple[np.ndarray]:
        prints, classes, _ = tokens(text)
        listed, values = shared.value.find(prints)
        after = np.where(listed, values + ALL_CLASSES, classes)
        return (np.roll(after, 1) << 32 | after,)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (every,) in gathered(pairs_of(batch["text"]) for batch in slices(batches)):
            pairs, times = np.unique(every, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    found = texts.mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    return found.select(F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("second"), "times")


def summed(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    keys, at = np.unique(keys, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(at, times, len(keys)).astype(np.int64))], ["key", "times"])


def count_moves(pairs: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often class i is followed by class j, given each number's class."""
    shared = pairs.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ALL_CLASSES**2)
        for batch in batches:
            first, second = (shared.value[batch[c].to_numpy()] for c in ("first", "second"))
            table += np.bincount(first * ALL_CLASSES + second, batch["times"].to_numpy(), len(table))
        yield summed(np.flatnonzero(table), table[table > 0])

    found = pairs.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")).toArrow()
    table = np.zeros(ALL_CLASSES**2)
    table[found["key"].to_numpy()] = found["times"].to_numpy()
    return table.reshape(ALL_CLASSES, ALL_CLASSES)


def weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the bigrams' log likelihood that depends on the classes."""
    return float(weight(table).sum() - weight(table.sum(axis=0)).sum() - weight(table.sum(axis=1)).sum())


def gains(table: np.ndarray, right: np.ndarray, left: np.ndarray, itself: float, classes: int) -> np.ndarray:
    """What the likelihood gains if a word, not in the table now, joins each of the first classes."""
    rows, columns, corner = table.sum(axis=1)[:classes], table.sum(axis=0)[:classes], np.diag(table)[:classes]
    across, down = table[:classes], table[:, :classes]
    gain = (weight(across + right) - weight(across)).sum(axis=1) + (weight(down + left[:, None]) - weight(down)).sum(axis=0)
    after, before = right[:classes], left[:classes]
    gain += weight(corner + after + before + itself) - weight(corner + after) - weight(corner + before) + weight(corner)
    return gain - (weight(rows + right.sum() + itself) - weight(rows) + weight(columns + left.sum() + itself) - weight(columns))


def best_classes(pairs: DataFrame, own: np.ndarray, table: np.ndarray, moving: np.ndarray) -> np.ndarray:
    """The classes after each moving word has gone to its best one, all others standing still."""
    shared = pairs.sparkSession.sparkContext.broadcast((own, table, moving))
    width = 2 * ALL_CLASSES + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word: times before each class, after each class, and beside itself."""
        own, _, moving = shared.value
        for first, second, times in gathered(tuple(batch[c].to_numpy() for c in ("first", "second", "times")) for batch in batches):
            same = first == second
            right, left = moving[first], moving[second] & ~same
            after = first * width + np.where(same, 2 * ALL_CLASSES, own[second])
            before = second * width + ALL_CLASSES + own[first]
            yield summed(np.concatenate([after[right], before[left]]), np.concatenate([times[right], times[left]]))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, table, _ = shared.value
        for batch in batches:
            words, chosen = batch["word"].to_numpy(), []
            for word, row in zip(words, batch["beside"], strict=True):
                counts = np.zeros(width)
                counts[row.values.field("at").to_numpy()] = row.values.field("times").to_numpy()
                right, left, itself = counts[:ALL_CLASSES], counts[ALL_CLASSES:-1], counts[-1]
                rest, old = table.copy(), own[word]
                rest[old] -= right
                rest[:, old] -= left
                rest[old, old] -= itself
                chosen.append(int(gains(rest, right, left, itself, CLASSES).argmax()))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(chosen, pa.int64())], ["word", "class"])

    sums = pairs.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    at = F.struct((F.col("key") % width).alias("at"), "times")
    words = sums.groupBy(F.floor(F.col("key") / width).alias("word")).agg(F.collect_list(at).alias("beside"))
    found = words.mapInArrow(choose, "word long, class long").toArrow()
    result = own.copy()
    result[found["word"].to_numpy()] = found["class"].to_numpy()
    return result


def cluster(pairs: DataFrame, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each listed word, words given by falling frequency, and the class bigrams."""
    core = min(len(endings), CORE)
    inner = pairs.where(F.col("first").between(ALL_CLASSES, ALL_CLASSES + core - 1) & F.col("second").between(ALL_CLASSES, ALL_CLASSES + core - 1)).toArrow()
    among = np.zeros((max(core, 1), max(core, 1)))
    among[inner["first"].to_numpy() - ALL_CLASSES, inner["second"].to_numpy() - ALL_CLASSES] = inner["times"].to_numpy()
    own = np.concatenate([np.arange(ALL_CLASSES), exchange(among, CLASSES)[:core], endings[core:]])
    table, numbers = count_moves(pairs, own), np.arange(len(own))
    # The other words join first. Then half of the words move at a time, as neighbours that move together may both lose.
    for turn in range(0 if len(endings) > core else 1, ROUNDS):
        moving = (numbers >= ALL_CLASSES) & (numbers % 2 == turn % 2) if turn else numbers >= ALL_CLASSES + core
        new = best_classes(pairs, own, table, moving)
        moves = count_moves(pairs, new)
        if turn and likelihood(moves) <= likelihood(table):
            break
        few = (new != own).sum() < len(endings) // 100
        own, table = new, moves
        if turn and few:
            break
    return own[ALL_CLASSES:], table


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """The class of each word, words given by falling frequency with their bigram counts."""

    size = len(pairs)
    own = np.arange(size) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(EXCHANGES):
        moved = 0
        for word in range(size):
            right = np.bincount(own, pairs[word], classes)
            left = np.bincount(own, pairs[:, word], classes)
            itself, old = pairs[word, word], own[word]
            right[old] -= itself
            left[old] -= itself
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself
            new = int(gains(table, right, left, itself, classes).argmax())
            own[word] = new
            moved += new != old
            table[new] += right
            table[:, new] += left
            table[new, new] += itself
        if moved < size // 100:
            break
    return own


@dataclass
class ClassModel:
    """Word counts as a table, and all of bounded size: common counts, classes and transitions."""

    counts: DataFrame
    common: Lookup
    classes: Lookup
    moves: np.ndarray
    totals: np.ndarray
    unseen: np.ndarray
    discount: float
    tokens: int
    words: int

    @property
    def base_log(self) -> float:
        return float(np.log10(self.tokens + self.words + 1))


def fit_classes(rows: DataFrame) -> ClassModel:
    """Learn from all given texts; null texts count as empty, and each text ends in an end token."""
    texts = rows.select(as_bytes().alias("text"))
    counts = stored(count_words(texts), "word-counts")
    sums = counts.agg(F.sum("times"), F.count("*"), F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2)).first()
    common = counts.orderBy(F.desc("times"), "word").limit(LOCAL_WORDS).toArrow().sort_by([("times", "descending"), ("word", "ascending")])
    prints, times = common["word"].to_numpy().view(np.uint64), common["times"].to_numpy()
    often = counts.where(F.col("times") >= OFTEN).toArrow().sort_by([("times", "descending"), ("word", "ascending")])
    listed = often if len(often) > CORE else common.slice(0, CORE + 1)
    listed = listed.filter(pa.array(listed["word"].to_numpy().view(np.uint64) != END))
    clustered, endings = listed["word"].to_numpy().view(np.uint64), listed["ending"].to_numpy()
    pairs = stored(count_pairs(texts, Lookup.of(clustered, np.arange(len(clustered)))), "word-pairs")
    own, moves = cluster(pairs, endings)
    classes = Lookup.of(clustered, own)
    totals = moves.sum(axis=0)
    share = (totals + 1) / (totals.sum() + ALL_CLASSES)
    moves = (moves + share) / (moves.sum(axis=1, keepdims=True) + 1)

    # Words per class: those by ending, less the clustered ones among them.
    distinct = np.bincount(own, minlength=ALL_CLASSES)
    for row in counts.groupBy("ending").count().collect():
        distinct[row.ending] += row["count"]
    distinct -= np.bincount(endings, minlength=ALL_CLASSES)
    discount = (sums[2] + 0.5) / (sums[2] + 2 * sums[3] + 1)
    unseen = (discount * distinct + 1) / (totals + 1)
    return ClassModel(counts, Lookup.of(prints, times), classes, np.log10(moves), totals, np.log10(unseen), discount, sums[0] or 0, sums[1])


def score_texts(rows: DataFrame, model: ClassModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score, perplexity) of each document.

    ``score`` is the model's log10 probability of the text with its end token,
    ``base_score`` that of single words with add-one smoothing. All unseen words
    count as one, as in the base. A null or empty text is an end token alone.
    Each input row gives one row, also where a doc_id is repeated or null.
    """
    local = (model.common, model.classes, model.moves, model.totals, model.unseen, model.discount)
    shared = rows.sparkSession.sparkContext.broadcast(local)
    names = ["row", "doc_id", "word", "class", "times", "n_tokens", "n_known", "base", "score"]

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, classes, moves, totals, _, discount = shared.value
        for batch in slices(batches):
            prints, own, bounds = tokens(batch["text"])
            listed, values = classes.find(prints)
            own = np.where(listed, values, own)
            known, times = common.find(prints)
            # The token before a text's first is the end token of the text before it.
            steps = moves[np.roll(own, 1), own]
            steps += np.where(known, np.log10((np.maximum(times, 1) - discount) / (totals[own] + 1)), 0)
            parts = [np.where(known, np.log10(times + 1.0), 0), steps, known]
            base, score, seen = (np.add.reduceat(x, bounds[:-1], dtype=np.float64) for x in parts)
            none, count = pa.nulls(len(batch), pa.int64()), np.diff(bounds)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], none, none, none, pa.array(count), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(score)], names)

            text_of = np.repeat(np.arange(len(batch)), count)[~known]
            rare, kinds = prints[~known], own[~known]
            order = np.lexsort((rare, text_of))
            text_of, rare, kinds = text_of[order], rare[order], kinds[order]
            first = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (text_of[1:] != text_of[:-1])])) if len(rare) else np.zeros(0, int)
            often, zeros = np.diff(np.append(first, len(rare))), np.zeros(len(first))
            documents = [batch[c].take(pa.array(text_of[first])) for c in ("row", "doc_id")]
            columns = [*documents, *map(pa.array, (rare[first].view(np.int64), kinds[first], often, zeros.astype(int), zeros.astype(int), zeros, zeros))]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), as_bytes().alias("text"))
    parts = stored(texts.mapInArrow(walk, "row long, doc_id long, word long, class long, times long, n_tokens long, n_known long, base double, score double"), "score-parts")
    counts = model.counts.select("word", F.col("times").alias("trained"))
    rare = parts.where("word is not null").join(counts, "word", "left")
    per_class = F.array(*[F.struct(F.lit(float(np.log10(t + 1))).alias("total"), F.lit(float(u)).alias("unseen")) for t, u in zip(model.totals, model.unseen, strict=True)])
    own = F.get(per_class, F.col("class").cast("int"))
    emission = F.when(F.col("trained").isNull(), own["unseen"]).otherwise(F.log10(F.col("trained") - model.discount) - own["total"])
    joined = rare.select(
        "row",
        "doc_id",
        "n_tokens",
        F.when(F.col("trained").isNull(), 0).otherwise(F.col("times")).alias("n_known"),
        (F.col("times") * F.log10(F.coalesce("trained", F.lit(0)) + 1)).alias("base"),
        (F.col("times") * emission).alias("score"),
    )
    whole = parts.where("word is null").select(joined.columns).union(joined).groupBy("row", "doc_id")
    sums = whole.agg(*[F.sum(c).alias(c) for c in joined.columns[2:]])
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("base") - F.col("n_tokens") * model.base_log).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
