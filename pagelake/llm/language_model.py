"""A hidden Markov language model over words, trained on the corpus it scores.

Latent states emit symbols.  The most frequent words are symbols of their
own; every other word belongs to one of a fixed number of ending classes and
is drawn from its class by its corpus count.  So the model has a bounded size
however many words there are, and still gives every word its own chance.

Training is Baum-Welch: tasks run the forward-backward pass over their part
of the corpus, Spark sums the expected counts, and the next round starts from
them.  Early rounds use small shares of the documents to find the states, and
the last one takes its counts from all training documents.
Scoring runs the scaled forward recursion over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import id_fold, read_documents
from pagelake.llm.textarrays import TextBatch, text_chunks, utf8_list
from pagelake.session import materialize

STATES = 12
#: Words that are symbols of their own, at most.
SYMBOLS = 1 << 14
#: Classes of the other words, by their last three bytes.
CLASSES = 1 << 10
#: Words whose counts every task holds, at most; the counts of rarer ones come from a join.
KNOWN_WORDS = 1 << 19
SLOT_BITS = 22
#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Words gathered in a task before their counts are handed on.
COUNT_AT_ONCE = 1 << 22
#: Documents are dealt into 32 shares; each round of training uses those named.
ROUNDS = ((0,), (0,), (0,), (0,), (1,), (2, 3), (4, 5, 6, 7), tuple(range(32)))
STRIP = 256


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their classes, and where each text begins."""
    b = TextBatch(texts)
    ends = b.first_word[1:]
    ending = b.hasher.spans(np.maximum(b.starts, b.ends - 3), b.ends) % np.uint64(CLASSES)
    counts = np.diff(b.first_word) + 1
    return np.insert(b.word_hashes(), ends, END), np.insert(ending.astype(np.int64), ends, 0), np.concatenate([[0], np.cumsum(counts)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The texts a few megabytes at a time, which bounds what is laid out of them at once."""
    return (chunk for rows in batches for _, chunk in text_chunks(utf8_list(rows["text"])))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in ``docs`` (text): word, class, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            word, at, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            return pa.record_batch([word.view(np.int64), np.concatenate(classes)[at], n], ["word", "class", "count"])

        words, classes, size = [], [], 0
        for chunk in _chunks(batches):
            w, c, _ = tokens(chunk)
            words.append(w)
            classes.append(c)
            size += len(w)
            if size >= COUNT_AT_ONCE:
                yield summed()
                words, classes, size = [], [], 0
        if size:
            yield summed()

    counted = docs.select("text").mapInArrow(count, "word long, class long, count long")
    return counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The corpus' totals and its frequent words, found by one look into a table of slots.

    Where two words want one slot the more frequent one has it; the other
    counts as rare.
    """

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    #: log10 of what a class' words share, without those that are symbols.
    class_size: np.ndarray
    _slots: np.ndarray | None = field(default=None, repr=False)

    @property
    def symbols(self) -> int:
        return min(SYMBOLS, len(self.words)) + CLASSES

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_slots": None}

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's rank by frequency, or -1 for a rare one."""
        if not len(self.words):
            return np.full(len(words), -1)
        if self._slots is None:
            self._slots = np.full(1 << SLOT_BITS, -1, np.int32)
            self._slots[_slot(self.words)] = np.arange(len(self.words))
        rank = self._slots[_slot(words)]
        return np.where(self.words[rank] == words, rank, -1)

    def to_symbols(self, rank: np.ndarray, classes: np.ndarray) -> np.ndarray:
        own = self.symbols - CLASSES
        return np.where((rank >= 0) & (rank < own), rank, own + classes)


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect totals, class sizes and the at most ``KNOWN_WORDS`` most frequent words."""
    # Sixteen steps for each doubling of the count: a histogram of bounded size.
    level = F.floor(F.log2("count") * 16).cast("int")
    levels = sorted(((r["level"], r["n"]) for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    least, held = 1 << 30, 0
    for step, n in levels:
        held += n
        if held > KNOWN_WORDS:
            break
        least = step
    frequent = counts.filter(level >= least).toArrow()
    words = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
    n, classes = frequent["count"].to_numpy(), frequent["class"].to_numpy()
    order = np.lexsort((words, -n))
    _, first = np.unique(_slot(words[order]), return_index=True)
    order = order[np.sort(first)]
    words, n, classes = words[order], n[order], classes[order]

    sizes = np.full(CLASSES, 0.5)
    for r in counts.groupBy("class").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        sizes[r["class"]] += r["n"] + 0.5 * r["v"]
    own = slice(0, min(SYMBOLS, len(words)))
    sizes -= np.bincount(classes[own], n[own] + 0.5, CLASSES)
    total = counts.agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).first()
    return Vocabulary(total["n"] or 0, total["v"], words, n, np.log10(np.maximum(sizes, 0.5)))


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    #: One row of chances for each symbol.
    emit: np.ndarray

    @classmethod
    def first(cls, usual: np.ndarray, seed: int = 5) -> HiddenMarkovModel:
        """States that differ from the corpus' symbol frequencies at random and tend to stay."""
        rng = np.random.default_rng(seed)
        emit = usual[:, None] * rng.lognormal(0, 0.5, (len(usual), STATES))
        move = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    def expected_counts(self, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over strips of a running text; ``begins`` marks the texts' first symbols.

        A strip that begins inside a text starts from how often each state is
        visited in the long run.  Returns the expected starts of texts, moves
        and emissions.
        """
        strips = -(-len(symbols) // STRIP)
        held = np.arange(strips * STRIP) < len(symbols)
        grid = lambda x, fill: np.concatenate([x, np.full(strips * STRIP - len(x), fill, x.dtype)]).reshape(strips, STRIP).T
        o, new, held = grid(symbols, 0), grid(begins, True), grid(held, False)
        in_long_run = np.linalg.matrix_power(self.move, 1 << 10)[0]
        chance = self.emit[o]
        ahead = np.empty_like(chance)
        for t in range(STRIP):
            state = np.where(new[t][:, None], self.start, ahead[t - 1] @ self.move if t else in_long_run) * chance[t]
            ahead[t] = state / state.sum(axis=1, keepdims=True)
        moves = np.zeros((STATES, STATES))
        back = np.ones((strips, STATES))
        seen = np.empty_like(chance)
        for t in range(STRIP - 1, -1, -1):
            both = ahead[t] * back
            seen[t] = both / both.sum(axis=1, keepdims=True)
            if t:
                later = chance[t] * back
                step = later @ self.move.T
                before = ahead[t - 1]
                scale = np.where(new[t] | ~held[t], 0, 1 / (before * step).sum(axis=1))[:, None]
                moves += self.move * ((before * scale).T @ later)
                back = np.where(new[t][:, None], 1.0, step / step.sum(axis=1, keepdims=True))
        seen *= held[:, :, None]
        emissions = np.stack([np.bincount(o.ravel(), seen[:, :, k].ravel(), len(self.emit)) for k in range(STATES)], 1)
        return seen[new].sum(axis=0), moves, emissions

    def log10_likelihood(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 chance of each whole text, all texts going forward side by side, longest first."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, total = first[:-1][order], np.zeros(len(length))
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
        state = np.broadcast_to(self.start, (len(length), STATES))
        for t, n in enumerate(running):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[begin[:n] + t]]
            scale = state.sum(axis=1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(length))
        out[order] = total
        return out


def train(docs: DataFrame, words: Vocabulary, usual: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over ``docs`` (doc_id, text); ``usual`` has the symbols' shares of the corpus."""
    model = HiddenMarkovModel.first(usual)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(32))
    columns = [f"s{k}" for k in range(STATES)]
    for parts in ROUNDS:
        shared = docs.sparkSession.sparkContext.broadcast((words, model))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words, model = shared.value
            sums = np.zeros((1 + STATES + words.symbols, STATES))
            for chunk in _chunks(batches):
                w, classes, first = tokens(chunk)
                symbols, begins = words.to_symbols(words.find(w), classes), np.zeros(len(w), bool)
                begins[first[:-1]] = True
                for i in range(0, len(w), STRIP * 1024):
                    s = slice(i, i + STRIP * 1024)
                    starts, moves, emissions = model.expected_counts(symbols[s], begins[s])
                    sums += np.concatenate([starts[None], moves, emissions])
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch([pa.array(used), *map(pa.array, np.ascontiguousarray(sums[used].T))], ["row", *columns])

        counted = docs.filter(share.isin(*parts)).select("text").mapInArrow(
            count, "row long, " + ", ".join(f"{c} double" for c in columns)
        ).groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        sums = np.zeros((1 + STATES + words.symbols, STATES))
        sums[counted["row"].to_numpy().astype(np.int64)] = np.stack([counted[c].to_numpy() for c in columns], 1)
        if not sums.any():
            continue
        starts, moves, emissions = sums[0] + 1, sums[1 : 1 + STATES] + 1, sums[1 + STATES :] + 200 * usual[:, None]
        model = HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))
    return model


def scored(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: HiddenMarkovModel) -> DataFrame:
    """``docs`` (doc_id, text) with n_tokens, n_known, base_score and score.

    Tasks know the frequent words' counts; the rare words of a text are
    looked up in ``counts`` by a join and added.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, model))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        known_log = np.log10(words.counts + 0.5) if len(words.counts) else np.zeros(1)
        part, row = TaskContext.get().partitionId(), 0
        for rows, chunk in ((r.slice(at, len(c)), c) for r in batches for at, c in text_chunks(utf8_list(r["text"]))):
            w, classes, first = tokens(chunk)
            rank = words.find(w)
            known, symbols = rank >= 0, words.to_symbols(rank, classes)
            per_text = lambda x: np.add.reduceat(x, first[:-1]) if len(w) else np.zeros(0)
            logs = np.where(known, known_log[rank], 0.0)
            drawn = symbols >= words.symbols - CLASSES
            inside = per_text(np.where(drawn, logs - words.class_size[classes], 0.0))
            rare = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
            yield pa.record_batch(
                [
                    pa.array((part << 40) + row + np.arange(len(first) - 1)), rows["doc_id"], pa.array(np.diff(first)),
                    pa.array(per_text(known.astype(np.int64)), pa.int64()), pa.array(per_text(logs)),
                    pa.array(model.log10_likelihood(symbols, first) + inside),
                    pa.ListArray.from_arrays(rare, w[~known].view(np.int64)),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "logs", "score", "rare"],
            )
            row += rows.num_rows

    texts = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            forward, "row long, doc_id long, n_tokens long, n_known long, logs double, score double, rare array<long>"
        ),
        "forward-scores",
    )
    rare = texts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = rare.join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rest"),
    )
    size = float(np.log10(words.total + 0.5 * (words.distinct + 1)))
    rest = F.coalesce("rest", F.lit(0.0))
    return texts.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + rest - F.col("n_tokens") * size).alias("base_score"), (F.col("score") + rest).alias("score"),
    )


def symbol_shares(words: Vocabulary) -> np.ndarray:
    own = words.symbols - CLASSES
    shares = np.concatenate([words.counts[:own] + 0.5, 10**words.class_size])
    return shares / shares.sum()


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on those outside the held-out fifth.

    A null text is an empty one: its only token is the end.  Repeated rows
    count as often as they stand in the table and get equal scores; a null id
    is never held out.  Without a training document every word is unseen.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text")
    held_out = F.coalesce(id_fold("doc_id", 5) == 1, F.lit(False))
    training = docs.filter(~held_out)
    counts = materialize(word_counts(training), "word-counts")
    words = vocabulary(counts)
    model = train(training, words, symbol_shares(words))
    return scored(docs, counts, words, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
