"""Benchmark passages in documents, found by latent semantic search.

Passages are TF-IDF vectors over hashed words.  A randomised singular value
decomposition of the whole corpus' passages gives a small latent space:
every task multiplies its passages with random directions and back, Spark
sums the products, and their orthonormal basis spans the strongest word
associations.  Document passages close to a benchmark passage in that space
are candidates, and so is every place of a word that a copy can't do without,
so short copies don't depend on how close they come.  A candidate counts as a
leak when its words hold most of the benchmark text in order, or a good part
of it together with its last words, the place of the answer.  A paraphrase may
lack every rare word: only its place in the latent space finds it, and about
half of the words in order, with most of the answer, confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.tables import read_documents
from pagelake.llm.textarrays import TextBatch, ragged, text_chunks, utf8_list
from pagelake.sources.store import table_path

FEATURE_BITS = 15
#: Random directions that the corpus is multiplied with, and dimensions kept.
SKETCH = 56
DIMENSIONS = 48
#: Power of the inverse frequency that weighs a word; the first power leaves
#: too much to common words, and unrelated passages would look alike.
RARITY = 3
#: A passage is three steps long and begins at every step.
STEP_WORDS = 8
PASSAGE_STEPS = 3
PASSAGE_WORDS = PASSAGE_STEPS * STEP_WORDS
#: Passages of documents times passages of benchmark texts that are compared at once.
COMPARED_AT_ONCE = 1 << 22
#: Bytes of text searched at a time; their words and passages take many times as much memory.
SEARCHED_BYTES = 1 << 19
#: Benchmark texts searched for in one pass over the documents.
ITEMS_AT_ONCE = 10_000


@dataclass(frozen=True)
class Rules:
    """What makes a candidate, and what makes a leak."""

    cosine: float = 0.68
    #: Share of the benchmark text's words that stand in order in the document.
    certain: float = 0.8
    #: A smaller share is enough where the last ``answer_words`` words are there too.
    possible: float = 0.6
    answer_words: int = 5
    #: Still fewer words make a paraphrase where the passages are close in the
    #: latent space and this share of the last words is there in order.
    reworded: float = 0.5
    reworded_answer: float = 0.6


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _whole_passages(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Features of the texts' words in rows of ``PASSAGE_WORDS``; a text's remainder fills up with its first words."""
    for _, chunk in text_chunks(texts):
        batch = TextBatch(chunk)
        words = np.diff(batch.first_word)
        rows = -(-words // PASSAGE_WORDS)
        place = ragged(np.zeros(len(words), np.int64), rows * PASSAGE_WORDS)
        owner = np.repeat(np.arange(len(words)), rows * PASSAGE_WORDS)
        yield _features(batch.word_hashes())[batch.first_word[owner] + place % words[owner]].reshape(-1, PASSAGE_WORDS)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Each feature's weight: log(passages / passages with it) over the whole corpus, to the power ``RARITY``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + (1 << FEATURE_BITS), np.int64)
        for rows in batches:
            for p in _whole_passages(utf8_list(rows["text"])):
                p = np.sort(p, axis=1)
                new = np.concatenate([np.ones((len(p), 1), bool), p[:, 1:] != p[:, :-1]], axis=1)
                sums[:-1] += np.bincount(p[new], minlength=1 << FEATURE_BITS)
                sums[-1] += len(p)
        used = np.flatnonzero(sums)
        yield pa.record_batch([used, sums[used]], ["feature", "n"])

    found = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(1 + (1 << FEATURE_BITS))
    sums[found["feature"].to_numpy().astype(np.int64)] = found["n"].to_numpy()
    return (np.log((1 + sums[-1]) / (1 + sums[:-1])) ** RARITY).astype(np.float32)


def latent_space(docs: DataFrame, weights: np.ndarray, seed: int = 7) -> np.ndarray:
    """One row for each feature; a passage's place is the sum of its words' rows."""
    directions = np.random.default_rng(seed).normal(size=(1 << FEATURE_BITS, SKETCH)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(directions * weights[:, None])
    columns = [f"d{k}" for k in range(SKETCH)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SKETCH, 1 << FEATURE_BITS))
        for rows in batches:
            for p in _whole_passages(utf8_list(rows["text"])):
                add_product(sums, p, shared.value)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([pa.array(used), *map(pa.array, sums[:, used])], ["feature", *columns])

    found = docs.select("text").mapInArrow(multiply, "feature long, " + ", ".join(f"{c} double" for c in columns)).groupBy(
        "feature"
    ).agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    product = np.zeros((1 << FEATURE_BITS, SKETCH))
    product[found["feature"].to_numpy().astype(np.int64)] = np.stack([found[c].to_numpy() for c in columns], 1)
    return decompose(product * weights[:, None]) * weights[:, None]


def add_product(sums: np.ndarray, passages: np.ndarray, directions: np.ndarray) -> None:
    """Add passages' transpose times passages times directions, by direction and feature."""
    sketch = np.zeros((len(passages), directions.shape[1]), np.float32)
    for k in range(PASSAGE_WORDS):
        sketch += directions[passages[:, k]]
    flat = passages.ravel()
    for k in range(len(sums)):
        sums[k] += np.bincount(flat, np.repeat(sketch[:, k], PASSAGE_WORDS), 1 << FEATURE_BITS)


def decompose(product: np.ndarray) -> np.ndarray:
    """Right singular vectors over singular values, from the product with random directions.

    The product's left singular vectors span the passages' strongest
    directions, and its singular values are in proportion to the squares of
    theirs.  Dividing gives every dimension an equal say; otherwise the few
    that tell languages apart would drown the others.
    """
    vectors, squares, _ = np.linalg.svd(product, full_matrices=False)
    scale = np.sqrt(np.maximum(squares, squares[0] * 1e-9 + 1e-9))
    return (vectors / scale)[:, :DIMENSIONS].astype(np.float32)


def _steps(batch: TextBatch, hashes: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every step of the texts: text, first word, and the sum of its words' places in the latent space."""
    words = np.diff(batch.first_word)
    steps = -(-words // STEP_WORDS)
    text = np.repeat(np.arange(len(words)), steps)
    first = batch.first_word[text] + ragged(np.zeros(len(words), np.int64), steps) * STEP_WORDS
    end = batch.first_word[text + 1]
    # A step cut short by its text's end is filled up with a feature that adds nothing.
    features = np.append(_features(hashes), len(space))
    space = np.concatenate([space, np.zeros((1, DIMENSIONS), np.float32)])
    sums = np.zeros((len(first), DIMENSIONS), np.float32)
    for k in range(STEP_WORDS):
        sums += space[features[np.where(first + k < end, first + k, -1)]]
    return text, first, sums


def _passages(text: np.ndarray, sums: np.ndarray, steps: int) -> np.ndarray:
    """Latent unit vectors of the passages of ``steps`` steps that begin at each step."""
    whole = sums.copy()
    for k in range(1, steps):
        same = text[k:] == text[:-k]
        whole[:-k][same] += sums[k:][same]
    return whole / np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1e-9)


class LeakFinder:
    """Benchmark texts (id, text) in the latent space, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], space: np.ndarray, rules: Rules = Rules(), weights: np.ndarray | None = None):
        """``weights`` has each feature's inverse frequency; without it all words count as equally rare."""
        self.space, self.rules = space, rules
        self.ids = [i for i, _ in items]
        batch = TextBatch([t.encode() for _, t in items])
        hashes = batch.word_hashes()
        self.words = [w.tolist() for w in np.split(hashes, batch.first_word[1:-1])]
        self.distinct = [frozenset(w) for w in self.words]
        text, first, sums = _steps(batch, hashes, space)
        vectors = _passages(text, sums, PASSAGE_STEPS)
        # Only whole passages, or a short text's single one.
        whole = (first + PASSAGE_WORDS <= batch.first_word[text + 1]) | (first == batch.first_word[text])
        self.item, self.begin, self.vectors = text[whole], (first - batch.first_word[text])[whole], vectors[whole]
        # Words around a short text would hide it in a passage of full length.
        short = np.flatnonzero(np.diff(batch.first_word)[self.item] < PASSAGE_WORDS)
        self.sought = [(PASSAGE_STEPS, np.arange(len(self.item))), (PASSAGE_STEPS - 1, short)]
        rarity = (np.ones(len(space)) if weights is None else weights)[_features(hashes)]
        keys = [
            (word, item, place)
            for item, (a, b) in enumerate(zip(batch.first_word[:-1], batch.first_word[1:]))
            for place in self._key_places(rarity[a:b])
            for word in [self.words[item][place]]
        ]
        keys.sort()
        self.key_word = np.array([k[0] for k in keys], np.uint64)
        self.key_item, self.key_place = (np.array([k[i] for k in keys], np.int64) for i in (1, 2))
        self.has_key = np.zeros(len(space), bool)
        self.has_key[_features(self.key_word)] = True

    def _key_places(self, rarity: np.ndarray) -> set[int]:
        """Places of rare words in an item, at least one of which every leak of it holds.

        A leak by its share of words lacks so many at most; of one more than
        that, one is there.  A leak by its answer has all of the last words.
        """
        n = len(rarity)
        lacking = sum((n - k) / n >= self.rules.certain for k in range(1, n + 1))
        answer = max(n - self.rules.answer_words, 0)
        return {*np.argsort(-rarity, kind="stable")[: lacking + 1].tolist(), answer + int(np.argmax(rarity[answer:]))}

    def _by_key(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every key word among ``hashes``: where it stands, its item, and its place in the item."""
        at = np.flatnonzero(self.has_key[_features(hashes)])
        low, high = (np.searchsorted(self.key_word, hashes[at], side) for side in ("left", "right"))
        key = ragged(low, high - low)
        return np.repeat(at, high - low), self.key_item[key], self.key_place[key]

    def find(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text its leaks: item_id, share of the item's words, and cosine."""
        out = [[] for _ in texts]
        for at, chunk in text_chunks(texts, SEARCHED_BYTES):
            batch = TextBatch(chunk)
            hashes = batch.word_hashes()
            text, first, sums = _steps(batch, hashes, self.space)
            if not len(text) or not self.ids:
                continue
            at_word, item, place = self._by_key(hashes)
            owner = np.searchsorted(batch.first_word, at_word, side="right") - 1
            begin = np.maximum(at_word - place - batch.first_word[owner], 0)
            here = _passages(text, sums, PASSAGE_STEPS)[np.searchsorted(text, owner) + begin // STEP_WORDS]
            cosine = np.einsum("ij,ij->i", here, self.vectors[np.searchsorted(self.item, item)])
            found = [(owner, item, (at_word - place) // STEP_WORDS, cosine)]
            for steps, sought in self.sought:
                vectors, wanted = _passages(text, sums, steps), self.vectors[sought].T
                block = max(COMPARED_AT_ONCE // max(len(sought), 1), 1)
                for i in range(0, len(vectors) if len(sought) else 0, block):
                    near = (vectors[i : i + block] @ wanted).ravel()
                    pairs = np.flatnonzero(near >= self.rules.cosine)
                    p, q = np.divmod(pairs, len(sought))
                    q = sought[q]
                    # The item's words stand about where this passage suggests;
                    # passages that suggest nearly the same place share one look.
                    place = (first[i + p] - self.begin[q]) // STEP_WORDS
                    found.append((text[i + p], self.item[q], place, near[pairs]))
            owners, items, places, cosines = map(np.concatenate, zip(*found))
            # The most alike first: a text found whole needs no further look.
            order = np.lexsort((places, -cosines, items, owners))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            tried: set[tuple[int, int, int]] = set()
            for owner, item, place, cosine in zip(*(x[order].tolist() for x in (owners, items, places, cosines))):
                share, highest = best.get((owner, item), (0.0, cosine))
                if share < 1 and (owner, item, place) not in tried:
                    tried.add((owner, item, place))
                    # Words put in between move the item's ends apart.
                    slack = len(self.words[item]) // 4
                    begin = max((place - 1) * STEP_WORDS - slack, batch.first_word[owner])
                    # A text shorter than a passage may stand anywhere in it.
                    length = max(len(self.words[item]), PASSAGE_WORDS)
                    end = min((place + 2) * STEP_WORDS + length + slack, batch.first_word[owner + 1])
                    best[owner, item] = max(share, self._share(item, hashes[begin:end].tolist(), cosine)), highest
            for (owner, item), (share, cosine) in best.items():
                if share:
                    out[at + owner].append({"item_id": self.ids[item], "share": share, "cosine": cosine})
        return out

    def _share(self, number: int, region: list[int], cosine: float) -> float:
        """The share of an item's words that stand in order in ``region``; 0 where that makes no leak."""
        item, distinct, rules = self.words[number], self.distinct[number], self.rules
        # Too few words say too little when half of them are others.
        near = cosine >= rules.cosine and len(item) >= PASSAGE_WORDS
        least = min(rules.possible, rules.reworded) if near else rules.possible
        if len(distinct.intersection(region)) < least * len(distinct):
            return 0.0
        share = common_subsequence(item, region) / len(item)
        answer = item[-rules.answer_words :]
        answered = any(region[i : i + len(answer)] == answer for i in range(len(region)))
        if share >= rules.certain or share >= rules.possible and answered:
            return share
        reworded = near and share >= rules.reworded and common_subsequence(answer, region[len(region) // 3 :]) >= rules.reworded_answer * len(answer)
        return share if reworded else 0.0


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_places = full
    for x in b:
        hit = open_places & places.get(x, 0)
        open_places = (open_places + hit | open_places - hit) & full
    return len(a) - open_places.bit_count()


def with_leaks(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``docs`` with ``leaks``, an array of (item_id, share, cosine) for the benchmark texts they hold.

    ``docs`` has text and any other columns; ``benchmark`` has item_id and
    text.  Null and empty texts hold nothing and are found nowhere; repeated
    rows give repeated results; without documents or benchmark texts there are
    no leaks.  Benchmark texts are searched for in blocks of bounded size,
    each in one pass that needs no shuffle.
    """
    items = benchmark.select("item_id", "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    names = [f.name for f in docs.schema]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    leak = "array<struct<item_id:bigint,share:double,cosine:double>>"
    found = docs.withColumn("leaks", F.array().cast(leak))
    if not blocks:
        return found
    weights = inverse_frequencies(docs)
    space = latent_space(docs, weights)
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(LeakFinder([(r["item_id"], r["text"]) for r in mine], space, rules, weights))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("cosine", pa.float64())]))
            for rows in batches:
                before, now = rows["leaks"].to_pylist(), shared.value.find(utf8_list(rows["text"]))
                leaks = pa.array([a + b for a, b in zip(before, now)], kind)
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in names), leaks], [*names, "leaks"])

        found = found.mapInArrow(search, f"{schema}, leaks {leak}")
    return found


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark text that it holds: doc_id, item_id, share and cosine."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = with_leaks(read_documents(spark, data_dir, "doc_id", "text"), benchmark)
    return leaks.select("doc_id", F.inline("leaks"))
