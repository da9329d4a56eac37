"""The corpus operators against plain versions, on small rows and on the stored tables.

All secrets, personal data and insults below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from pagelake.llm import (
    benchmark_leaks, fingerprints, language_model, near_duplicates, personal_data, secrets, source_mix, token_files, toxicity,
)
from pagelake.llm.components import connected_components
from pagelake.llm.tables import tokenizer_path

DATA = os.environ["TEST_DATA_DIR"]
SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog again and again today", "a"),
    (2, "the quick brown fox jumps over the lazy dog again and again today", "a"),
    (2, "the quick brown fox jumps over the lazy dog again and again today", "a"),
    (3, "", "b"), (4, None, None), (None, "a text without id", None), (5, "é€😀 \n\t x", "b"), (6, LONG, "a"), (7, " \n ", "b"),
]


def documents(spark, data="odd"):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{DATA}/{data}/documents.parquet").select("doc_id", "text").collect()]


def words(text):
    return text.encode().lower().split()


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_shuffled_path(spark):
    order = np.random.default_rng(1).permutation(500).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (902, 901), (950, 950)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(500)} | {900: 900, 901: 900, 902: 900}


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = documents(spark)
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := words(t)) else set() for _, t in rows]
    holders, root = collections.defaultdict(list), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, mine in enumerate(sets):
        shared = collections.Counter(j for g in mine for j in holders[g])
        for j, n in shared.items():
            if 100 * n >= 85 * (len(mine) + len(sets[j]) - n):
                root[find(i)] = find(j)
        for g in mine:
            holders[g].append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    want = [(d, len(sets[i]), least.get(find(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)]
    got = near_duplicates.document_near_duplicates(spark, f"{DATA}/odd").collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == sorted(want, key=str)


def test_blocks_find_links_that_join_components():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(10, 110), np.arange(500, 600)]
    a, b = near_duplicates.joining_links(np.arange(4), np.arange(4), sets, 85)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 1), (1, 2)]


def test_near_duplicates_of_odd_rows(spark, odd_rows, no_rows):
    found = near_duplicates.near_duplicates(odd_rows.withColumnRenamed("doc_id", "id")).collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)]
    assert near_duplicates.near_duplicates(no_rows.withColumnRenamed("doc_id", "id")).count() == 0


def spans_digest(spans, kinds):
    return hashlib.sha256(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans)).encode()).hexdigest()


def test_personal_data_matches_plain_patterns(spark):
    def find(t):
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
            d = [int(c) for c in m[0] if c.isdigit()]
            if 14 <= len(d) <= 19 and sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(d[::-1])) % 10 == 0:
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
        return spans_digest(out, personal_data.BASE_KINDS)

    got = personal_data.document_personal_data(spark, f"{DATA}/odd").collect()
    assert sorted(((r["doc_id"], r["base_sha256"]) for r in got), key=str) == sorted(((d, find(t)) for d, t in documents(spark)), key=str)
    made_up = ["a@b.c_d@e.f", "1.2.3.4.5 300.1.1.1 +1 (555) 010-9999-", "x" * 50_000, "1" * 50_000, "é😀 a@b.co", "IBAN GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"]
    df = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    spans = [r[0] for r in personal_data.personal_data(df).orderBy("doc_id").select(personal_data.span_list("spans")).collect()]
    assert spans == ["email:0:5,email:5:11", "ip:0:7,phone:20:37", "", "", "email:3:9", "iban:5:32", ""]


def test_secrets_match_plain_patterns_and_owners(spark, no_rows):
    anycase = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(anycase, ("password", "passwd", "secret", "token"))) + "|" + anycase("api") + "_?" + anycase("key")
    plain = [
        (rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24),
    ]

    def find(t):
        return spans_digest(
            [(m.start(), k, m.end()) for k, (p, g, least) in enumerate(plain) for m in re.finditer(p, t) if len(m[g]) >= least],
            ("assign", "access", "hex"),
        )

    got = secrets.document_secrets(spark, f"{DATA}/odd").collect()
    assert sorted(((r["doc_id"], r["base_sha256"]) for r in got), key=str) == sorted(((d, find(t)) for d, t in documents(spark)), key=str)
    copied, own = "ghp_" + "Ab3dEf6hIj9k" * 3, "ghp_" + "Zy8xWv5uTs2r" * 3
    rows = [(i, f"use {copied} here", f"s{i}") for i in range(5)] + [(9, f"use {own} here", "s1"), (10, None, None)]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Its own key is found twice: by its prefix and as a random-looking string.
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 2, 10: 0}
    assert secrets.secret_spans(no_rows).count() == 0
    # A long s and a Kelvin sign are no Latin letters of either case.
    assert [k for _, k, *_ in secrets.candidates("\u017fecret=abcdef to\u212aen=abcdef ToKen=abcdef")] == [0]


def test_a_value_in_many_texts_of_one_source_is_no_secret(spark):
    # Made-up keys: one in a template, one in many copies of a single text.
    template, own = "ghp_" + "Ab3dEf6hIj9k" * 3, "ghp_" + "Zy8xWv5uTs2r" * 3
    rows = [(i, f"letter {i}: {template}", "s") for i in range(60)] + [(100 + i, f"use {own}", "s") for i in range(60)]
    found = secrets.secret_spans(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "spans").collect()
    assert {r["doc_id"]: bool(r["spans"]) for r in found} == {i: i >= 100 for i, *_ in rows}


def test_prefix_hashes_find_common_extensions():
    a, b = fingerprints._points("xx the same words end"), fingerprints._points("the same words go on")
    a, b = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    assert a.common_extension(3, b, 0) == len("the same words ")
    assert a.spans(3, 11) == b.spans(0, 8) != b.spans(1, 9)


def test_fingerprints_beside_next(spark, odd_rows, no_rows):
    rows = sorted(documents(spark, "sf0.01"))
    want = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        want[doc_id] = len(text), hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    got = fingerprints.document_fingerprints(spark, f"{DATA}/sf0.01").collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in got} == want
    assert len({r["fingerprint"] for r in got}) == len({t for _, t in rows})
    assert min(r["near_edited"] for r in got) > 0.6
    assert fingerprints.fingerprints_beside_next(odd_rows).count() == len(ODD_ROWS)
    assert fingerprints.fingerprints_beside_next(no_rows).count() == 0
    alone = fingerprints.fingerprints_beside_next(odd_rows.limit(1)).first()
    assert alone["near_next"] == 1.0


def test_source_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 7}") for i in range(3000)] + [(5000 + i, "w w", "tiny") for i in range(5)] + [(None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    sized = df.select("doc_id", "source", source_mix.word_count("text").alias("size"), source_mix.place("doc_id", "text").alias("place"))
    mixed = source_mix.with_copies(sized, source_mix.mix_thresholds(sized)).collect()
    taken, target = collections.Counter(), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert target["tiny"] == 30 and target[None] == 0
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for _, t, _ in rows))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)


def test_token_coder_round_trips():
    rng = np.random.default_rng(2)
    for ids in ([7], [token_files.MOST_ID] * 3000, [0] * 5000, rng.integers(0, token_files.MOST_ID + 1, 9000), rng.zipf(1.3, 20_000) % 50_000):
        ids = np.asarray(ids)
        code, filled = token_files.encode_ids(ids)
        assert (token_files.decode_ids(code, filled, len(ids)) == ids).all()


def test_files_written_earlier_stay_readable():
    code, filled = token_files.encode_ids(np.arange(5000) ** 2 % 977 * 50)
    assert (zlib.crc32(code), filled.tolist()) == (2388884656, [841, 839, 447])


def test_words_are_encoded_once_whatever_characters_they_hold():
    mine = token_files.WordTokenizer(tokenizer_path("byte_bpe_50k.json"))
    text = "a\0 b\0c first\nsecond b\0c"
    assert mine.encode(text) == mine._ids(text).tobytes()
    assert set(mine.known) == {"b\0c", "first\nsecond"}


def test_rare_ids_are_coded_where_two_trusted_predictions_fail():
    """Ids made up so that both predictions are nearly always right, differ, and then are both wrong."""
    trusted = [30, 31, 40, 50, 31, 41, *[i for n in range(450) for i in (1084 + n, 7, 9)], *[5] * 300, 30, 31]
    for rare in (8000, 40_000, token_files.MOST_ID):
        ids = np.array([*trusted, rare, *[5] * 300])
        code, filled = token_files.encode_ids(ids)
        assert (token_files.decode_ids(code, filled, len(ids)) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark, odd_rows, no_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    start, want = 0, []
    for doc_id, text in sorted(documents(spark, "sf0.01")):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.document_token_files(spark, f"{DATA}/sf0.01").collect()) == want
    path = tokenizer_path("byte_bpe_50k.json")
    assert token_files.token_digests(odd_rows, path).count() == len(ODD_ROWS)
    assert token_files.token_digests(no_rows, path).count() == 0
    mine = token_files.WordTokenizer(path)
    for text in ("", " a", "a  b", "a ", "<|endoftext|> x", "é ñ,\n b", "a\0 b"):
        assert mine.encode(text) == mine._ids(text).tobytes()


def test_workers_give_back_the_pieces_of_texts(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, f"a b{i} c{i}") for i in range(100)], "doc_id long, text string")
    assert token_files.token_digests(docs, path).count() == 100
    left = spark.sparkContext.parallelize(range(8), 8).map(lambda _: len(token_files.word_tokenizer(path).known))
    assert not any(left.collect())


def test_language_scores(spark):
    held_out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    rows, counts = documents(spark), collections.Counter()
    for doc_id, text in rows:
        if not held_out(doc_id):
            counts.update([*words(text), None])
    total = sum(counts.values())
    size = total + 0.5 * (len(counts) + 1)
    want = []
    for doc_id, text in rows:
        t = [*words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / size) for w in t)
        want.append((doc_id, held_out(doc_id), len(t), sum(counts[w] > 0 for w in t), total, round(base, 3)))
    got = language_model.document_language_scores(spark, f"{DATA}/odd").collect()
    assert sorted(((*r[:5], round(r["base_score"], 3)) for r in got), key=str) == sorted(want, key=str)
    unseen = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in unseen) > 0.95 * sum(r["base_score"] for r in unseen)


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    import itertools

    model = language_model.HiddenMarkovModel.first(np.array([0.5, 0.3, 0.2]))
    text = np.array([0, 2, 1])
    paths = sum(
        model.start[p[0]] * np.prod([model.emit[o, s] for o, s in zip(text, p)]) * model.move[p[0], p[1]] * model.move[p[1], p[2]]
        for p in itertools.product(range(language_model.STATES), repeat=3)
    )
    both = model.log10_likelihood(np.concatenate([text, text[:1]]), np.array([0, 3, 4]))
    assert both[0] == pytest.approx(math.log10(paths))


def test_leaks_are_the_documents_that_hold_a_benchmark_text(spark, odd_rows, no_rows):
    benchmark = spark.read.parquet(f"{DATA}/sf0.01/benchmark.parquet")
    items = [(r["item_id"], " ".join(r["text"].split())) for r in benchmark.collect()]
    want = {(d, i) for d, t in documents(spark, "sf0.01") for i, item in items if item in " ".join(t.split())}
    got = benchmark_leaks.document_benchmark_leaks(spark, f"{DATA}/sf0.01").collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want
    assert benchmark_leaks.with_leaks(no_rows, benchmark).count() == 0
    assert benchmark_leaks.with_leaks(odd_rows, benchmark.limit(0)).filter("size(leaks) > 0").count() == 0


def test_toxicity_on_unseen_misspellings(spark, odd_rows):
    rng = np.random.default_rng(4)
    plain = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("ra", "lo", "mi")]
    text = lambda *extra: " ".join([*rng.choice(plain, 60), *extra, *rng.choice(plain, 20)]).encode()
    insults = [f"grobnik{end}" for end in ("", "s", "ar", "os", "en", "ler", "ing", "isch", "ette", "ado")]
    texts = [text(rng.choice(insults)) for _ in range(150)] + [text() for _ in range(300)]
    model = toxicity.train(texts, np.arange(450) < 150)
    scores = model.scores([text("grobnikum"), text(), b"", b"bara " * 50])
    assert scores[0] > 0.5 and (scores[1:] < 0.5).all()
    assert toxicity.with_toxicity(odd_rows, model).count() == len(ODD_ROWS)
    assert toxicity.train([], np.zeros(0, bool)).scores([b"x"])[0] < 0.5


def test_short_benchmark_text_late_in_a_passage():
    """A text shorter than a passage is found wherever it stands, and a search for nothing finds nothing."""
    rng = np.random.default_rng(5)
    space = rng.normal(size=(1 << benchmark_leaks.FEATURE_BITS, benchmark_leaks.DIMENSIONS)).astype(np.float32)
    item = " ".join(f"item{i}" for i in range(16))
    texts = [" ".join([*(f"other{i}" for i in range(before)), item, *(f"more{i}" for i in range(40))]).encode() for before in (0, 8, 15, 23)]
    finder = benchmark_leaks.LeakFinder([(7, item)], space)
    assert [[leak["item_id"] for leak in leaks] for leaks in finder.find([*texts, b"", b"one two"])] == [[7]] * 4 + [[], []]
    assert benchmark_leaks.LeakFinder([], space).find(texts) == [[]] * 4


def test_reworded_and_short_benchmark_texts_are_found():
    """Copies that the word order accepts are found wherever the latent space puts them."""
    rng = np.random.default_rng(6)
    space = rng.normal(size=(1 << benchmark_leaks.FEATURE_BITS, benchmark_leaks.DIMENSIONS)).astype(np.float32)
    items = [(n, [f"item{n}x{i}" for i in range(n)]) for n in (5, 8, 16, 40)]
    finder = benchmark_leaks.LeakFinder([(n, " ".join(item)) for n, item in items], space)
    for n, item in items:
        for before in range(0, 30, 3):
            copy = [f"new{i}" if i % 5 == before % 5 else w for i, w in enumerate(item[: n - n % 5])] + item[n - n % 5 :]
            for held in (item, copy):
                text = " ".join([*(f"other{i}" for i in range(before)), *held, *(f"more{i}" for i in range(40))])
                assert [leak["item_id"] for leak in finder.find([text.encode()])[0]] == [n]


def test_paraphrases_are_found_by_their_place_in_the_latent_space():
    """Some 35 words in 100 are others: too many for a copy, so the space has to show that the passages are alike."""
    rng = np.random.default_rng(11)
    words = np.array([f"word{i}" for i in range(4000)])
    space = rng.normal(size=(1 << benchmark_leaks.FEATURE_BITS, benchmark_leaks.DIMENSIONS)).astype(np.float32)
    items = [rng.choice(words, 48) for _ in range(60)]
    texts = []
    for item in items:
        said = item.copy()
        said[rng.choice(43, 17, replace=False)] = rng.choice(words, 17)
        texts.append(" ".join([*rng.choice(words, 40), *said, *rng.choice(words, 40)]).encode())
    held = lambda finder: [[leak["item_id"] for leak in leaks] for leaks in finder.find(texts)]
    named = [(i, " ".join(item)) for i, item in enumerate(items)]
    near = benchmark_leaks.Rules(cosine=0.5, possible=0.7)
    found = held(benchmark_leaks.LeakFinder(named, space, near))
    assert all(got in ([], [i]) for i, got in enumerate(found)) and sum(map(bool, found)) > 50
    elsewhere = benchmark_leaks.LeakFinder(named, space, benchmark_leaks.Rules(cosine=1.1, possible=0.7))
    assert not any(held(elsewhere))


def test_likeness_counts_what_stands_between_differences():
    rng = np.random.default_rng(8)
    text = rng.integers(97, 123, 6000).astype(np.uint32)
    edited = text.copy()
    edited[[0, 1500, 3000, 4500, -1]] = ord("#")
    a, b = fingerprints.Fingerprint.of(text), fingerprints.Fingerprint.of(edited)
    assert a.likeness(b) == b.likeness(a) > 0.8
    assert a.likeness(fingerprints.Fingerprint.of(rng.integers(97, 123, 6000).astype(np.uint32))) < 0.1


def test_training_ends_with_counts_of_every_document(spark):
    """Each document repeats a word of its own 2,000 times."""
    docs = spark.createDataFrame([(i, f"word{i} " * 2000, "a") for i in range(64)], SCHEMA)
    words = language_model.vocabulary(language_model.word_counts(docs))
    usual = language_model.symbol_shares(words)
    emit = language_model.train(docs, words, usual).emit
    # The last symbol never occurs, so its chances show how each state's counts were scaled.
    counts = (emit / emit[-1] * usual[-1]).sum(axis=1)[: len(words.counts)]
    own = counts[words.counts == 2000]
    assert len(own) == 64 and own.min() > 0.9 * own.max()
