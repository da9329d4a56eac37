"""Toxicity from subword vectors: a small softmax classifier that reads every passage.

A word is the mean of the vectors of its character n-grams, so a misspelt or
inflected insult shares most of its vectors with forms seen in training.  A
passage is the mean of its distinct words (filled up with zeros to its full length), and a linear softmax turns it into a
probability.  Vectors and softmax are trained together.  A document is as
toxic as its most toxic passage; otherwise one insult would drown in a long
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import id_fold, read_documents
from pagelake.llm.textarrays import TextBatch, ragged, text_chunks, utf8_list
from pagelake.sources.store import table_path

#: Bytes of an n-gram; a word is read with the white space on both sides.
GRAM_BYTES = (3, 4, 5, 6)
BUCKET_BITS = 17
PASSAGE_WORDS = 16


@dataclass(frozen=True)
class Training:
    """The bounded sample that the classifier is fitted on, and how.

    At most ``toxic_rows`` and ``clean_rows`` labelled texts, chosen by a hash
    of their ids among those of up to ``chars`` characters.  N-grams of fewer
    than ``passages`` passages are left out.
    """

    toxic_rows: int = 1500
    clean_rows: int = 4500
    chars: int = 20_000
    size: int = 8
    steps: int = 600
    batch: int = 1024
    rate: float = 0.02
    looks: int = 12
    passages: int = 10
    seed: int = 3


class Passages:
    """Texts cut into passages of ``PASSAGE_WORDS`` words, with the n-gram buckets of their distinct words."""

    def __init__(self, texts: list[bytes]):
        batch = TextBatch(texts)
        self.texts = len(texts)
        hashes = batch.word_hashes()
        _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        starts, ends = batch.starts[at] - 1, batch.ends[at] + 1
        owner, grams = [], []
        for n in GRAM_BYTES:
            counts = np.maximum(ends - starts - n + 1, 0)
            first = ragged(starts, counts)
            grams.append(batch.hasher.spans(first, first + n) >> np.uint64(64 - BUCKET_BITS))
            owner.append(np.repeat(np.arange(len(at)), counts))
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        self.grams = np.concatenate(grams)[order].astype(np.int32)
        # A word of one byte still has one 3-gram, so no word is without any.
        self.gram_count = np.bincount(owner, minlength=len(at))
        words = np.diff(batch.first_word)
        passages = -(-words // PASSAGE_WORDS)
        self.text = np.repeat(np.arange(len(texts)), passages)
        within = ragged(np.zeros(len(texts), np.int64), passages)
        # The last passage reaches back, so only shorter texts have a shorter one.
        last = np.maximum(batch.first_word[self.text + 1] - PASSAGE_WORDS, batch.first_word[self.text])
        first = np.minimum(batch.first_word[self.text] + within * PASSAGE_WORDS, last)
        length = np.minimum(PASSAGE_WORDS, batch.first_word[self.text + 1] - first)
        # A word counts once in a passage, however often it is repeated there.
        pairs = np.unique(np.repeat(np.arange(len(first)), length) * max(len(at), 1) + word[ragged(first, length)])
        passage, self.word = np.divmod(pairs, max(len(at), 1))
        self.length = np.bincount(passage, minlength=len(first))
        self.first = np.cumsum(self.length) - self.length


    @classmethod
    def of_many(cls, texts: list[bytes]) -> Passages:
        """The passages of any number of texts, laid out a few at a time to bound memory."""
        parts = [(at, cls(chunk)) for at, chunk in text_chunks(texts)]
        whole = parts[0][1]
        whole.texts = len(texts)
        words = np.cumsum([0, *(len(p.gram_count) for _, p in parts)])
        held = np.cumsum([0, *(len(p.word) for _, p in parts)])
        join = lambda name, offsets: np.concatenate([getattr(p, name) + o for (_, p), o in zip(parts, offsets)])
        whole.word, whole.first, whole.text = join("word", words), join("first", held), join("text", [at for at, _ in parts])
        for name in ("grams", "gram_count", "length"):
            setattr(whole, name, np.concatenate([getattr(p, name) for _, p in parts]))
        return whole


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Means of consecutive groups along the last axis; every group has at least one member."""
    if not len(counts):
        return np.zeros((*values.shape[:-1], 0), values.dtype)
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=-1) / counts.astype(values.dtype)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained classifier with its linear layer folded into the vectors.

    Means and the linear layer commute, so one number for each bucket gives
    the same scores as the vectors do.
    """

    bucket_scores: np.ndarray
    bias: float

    def passage_scores(self, p: Passages) -> np.ndarray:
        words = _means(self.bucket_scores[p.grams], p.gram_count)
        return _means(words[p.word[ragged(p.first, p.length)]], p.length) * (p.length / PASSAGE_WORDS) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities for whole texts; one without words gets that of a passage of zeros."""
        best = np.full(len(texts), -np.inf)
        for at, chunk in text_chunks(texts):
            p = Passages(chunk)
            np.maximum.at(best, p.text + at, self.passage_scores(p))
        best[np.isinf(best)] = self.bias
        return 1 / (1 + np.exp(-np.clip(best, -50, 50)))


def _buckets_in(p: Passages, least: int) -> np.ndarray:
    """Which buckets the words of about ``least`` passages or more use; rarer ones would only be learnt by heart."""
    uses = np.repeat(np.bincount(p.word, minlength=len(p.gram_count)), p.gram_count)
    return np.bincount(p.grams, uses, 1 << BUCKET_BITS) >= least


def train(texts: list[bytes], toxic: np.ndarray, how: Training = Training()) -> ToxicityModel:
    """Fit vectors and softmax with Adam on passages of labelled texts.

    Labels belong to texts, not passages.  In the first rounds every passage
    carries its text's label; after that a text is represented by the passage
    that scores highest, as a toxic text's other passages may well be clean,
    and a clean text's worst one is what the model has to learn from.
    Without texts of both classes the model finds nothing toxic.
    """
    buckets = 1 << BUCKET_BITS
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(buckets, np.float32), -5.0)
    rng = np.random.default_rng(how.seed)
    p = Passages.of_many(texts)
    gram_first = np.cumsum(p.gram_count) - p.gram_count
    # Row 0 stands for all buckets that are too rare; it stays at zero.
    known = np.flatnonzero(_buckets_in(p, how.passages))
    row_of = np.zeros(buckets, np.int32)
    row_of[known] = np.arange(1, len(known) + 1)
    rows = row_of[p.grams]
    weights = {
        # N-grams that training never meets stay at zero and say nothing.
        "vectors": np.zeros((how.size, len(known) + 1), np.float32),
        "layer": rng.normal(0, 0.3, (how.size, 2)).astype(np.float32),
        "bias": np.zeros(2, np.float32),
    }
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    step = 0

    def fold() -> ToxicityModel:
        difference = weights["layer"][:, 1] - weights["layer"][:, 0]
        scores = np.zeros(buckets, np.float32)
        scores[known] = difference @ weights["vectors"][:, 1:]
        return ToxicityModel(scores, float(weights["bias"][1] - weights["bias"][0]))

    clean = np.flatnonzero(~toxic[p.text])
    for look in range(how.looks):
        use = np.arange(len(p.text))
        if look >= how.looks // 4:
            order = np.lexsort((fold().passage_scores(p), p.text))
            worst = order[np.concatenate([p.text[order][1:] != p.text[order][:-1], [True]])]
            use = np.concatenate([worst, rng.choice(clean, min(len(clean), 4 * len(worst)), replace=False)])
        for _ in range(how.steps // how.looks):
            step += 1
            part = rng.choice(use, min(len(use), how.batch), replace=False)
            word = p.word[ragged(p.first[part], p.length[part])]
            distinct, word = np.unique(word, return_inverse=True)
            counts = p.gram_count[distinct]
            grams = rows[ragged(gram_first[distinct], counts)]
            vectors = _means(np.take(weights["vectors"], grams, axis=1), counts)
            filled = (p.length[part] / PASSAGE_WORDS).astype(np.float32)
            means = _means(vectors[:, word], p.length[part]) * filled
            logits = means.T @ weights["layer"] + weights["bias"]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            wrong = (chance - np.eye(2, dtype=np.float32)[toxic[p.text[part]].astype(int)]) / len(part)
            to_words = np.repeat(weights["layer"] @ wrong.T / PASSAGE_WORDS, p.length[part], axis=1)
            to_grams = [np.repeat(np.bincount(word, x, len(distinct)) / counts, counts) for x in to_words]
            gradients = {
                "vectors": np.array([np.bincount(grams, x, len(known) + 1) for x in to_grams], np.float32),
                "layer": means @ wrong,
                "bias": wrong.sum(axis=0),
            }
            gradients["vectors"][:, 0] = 0
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weights[k] -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return fold()


def labelled_sample(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """The bounded training sample: text and toxic.

    Ids are chosen without their texts, so only the chosen texts ever move.
    Of rows that repeat an id one is taken.
    """
    known = docs.select("doc_id", F.length("text").alias("chars")).filter(F.col("chars") <= how.chars).join(labels, "doc_id")
    first = lambda label, most: known.filter(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id"
    ).limit(most)
    chosen = first(0, how.clean_rows).union(first(1, how.toxic_rows))
    # At most clean_rows + toxic_rows ids.
    texts = docs.filter(F.length("text") <= how.chars).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def train_on(sample: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Train in one task, which gets the bounded sample and returns the model."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((label, text) for b in batches for text, label in zip(utf8_list(b["text"]), b["toxic"].to_pylist()))
        model = train([text for _, text in rows], np.array([label == 1 for label, _ in rows], bool), how)
        yield pa.record_batch([pa.array([model.bucket_scores.tobytes()]), pa.array([float(model.bias)])], ["scores", "bias"])

    row = sample.repartition(1).mapInArrow(fit, "scores binary, bias double").first()
    if row is None:
        return train([], np.zeros(0, bool))
    return ToxicityModel(np.frombuffer(row["scores"], np.float32), row["bias"])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` column, 0 to 1, from whole texts; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, toxicity double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            toxicity = pa.array(shared.value.scores(utf8_list(rows["text"])))
            yield pa.RecordBatch.from_arrays([*rows.columns, toxicity], [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str, how: Training = Training()) -> ToxicityModel:
    """A model from the labelled rows of ``docs`` outside the held-out fifth."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").filter(id_fold("doc_id", 5) != 0)
    return train_on(labelled_sample(docs.select("doc_id", "text"), labels, how), how)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out fifth of the ids.

    Only texts are scored; labels serve training alone.  Repeated rows get
    equal scores, and a null id is never held out.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text")
    scored = with_toxicity(docs, fit_toxicity(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
