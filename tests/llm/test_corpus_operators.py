"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, numbers and addresses here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import (decontamination, jaccard_join, language, packing, passages, personal_data,
                          quality, scoring, sharding, vector_search)
from eventide.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, extra array<int>, row int"


def make_texts(n=60, seed=3):
    rng = random.Random(seed)
    vocabulary = [a + b for a in "ka lo mi Nu té".split() for b in "ra se ti vo 中".split()]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice((30, 80, 160)))) for _ in range(n)]
    copies = []
    for text in base[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        copies += [text, " ".join(words), "lead in\n" + text]
    odd = [None, "", "  \t", "one", "one two", "one two", "ONE  TWO", "x" * 50_000, " ".join(["same"] * 3000)]
    return base + copies + odd


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], DOCS).repartition(3)  # the first three rows come twice


def test_near_copies_equal_brute_force(documents, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    found = jaccard_join.link_near_copies(documents, 3, 90).collect()
    assert len(found) == len(texts) + 3
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), parent[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repeated_passages_equal_brute_force(documents, texts):
    first = {}
    words = [WORD.findall(t or "") for t in texts]
    for i, w in enumerate(words):
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents).collect()}
    removed = 0
    for i, w in enumerate(words):
        gone = set()
        for s in range(len(w) - 49):
            if first[tuple(w[s:s + 50])] < i:
                gone |= set(range(s, s + 50))
        removed += len(gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert removed > 1000


def test_sketch_grows_with_the_corpus(documents, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_BITS", 15)
    many = documents.crossJoin(documents.sparkSession.range(40).withColumnRenamed("id", "copy")).select(
        F.concat_ws(" ", F.transform(F.split("text", " "), lambda w: F.concat(w, F.col("copy").cast("string")))).alias("text"))
    small, large = (passages.sketch_bits(d, 50) for d in (documents, many))
    assert small == 15 < large
    bits = np.unpackbits(passages.repeated_cells(many, 50, large))
    assert bits.mean() < 0.1


def test_packing_gives_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents.where("doc_id > 2"), path, capacity=256, piece_tokens=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts[3:], 3):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist() == ids
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_word_tokens_equal_the_tokenizer_on_odd_spelling():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts: marks that join small letters only, contractions, special tokens, mixed scripts.
    odd = ["J\u030c J j\u030c", "É. é× 3é4 don't DON'T x'S", "<|startoftext|> a<|endoftext|>b", "İstanbul \u212a ß ẞ ﬁ",
           "ΟΔΟΣ Σας 日本語。abc １２ ½ a_b __", "Ċa Ã\x1c\x1d a\x85b", "é", "", None]
    tokenizer, tokens = Tokenizer.from_file(path), packing.WordTokens(path)
    for texts in (odd, *([t] for t in odd)):
        for text, ids in zip(texts, tokens(pa.array(texts, pa.string()))):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_differencing_balances_and_raises_the_window_count():
    windows = packing.fill_windows([6, 6, 6], 10)  # 18 fits two windows only by volume
    assert sorted(map(len, windows)) == [1, 1, 1]
    lengths = [random.Random(1).randrange(1, 60) for _ in range(300)]
    sums = [sum(lengths[i] for i in w) for w in packing.difference_partition(lengths, 20)]
    assert max(sums) - min(sums) <= 5 and sum(sums) == sum(lengths)


def test_likelihood_prefers_word_order(spark):
    rng = random.Random(5)
    def ordered():
        return " ".join(w for _ in range(40) for w in (rng.choice("red blue".split()), rng.choice("car ship".split()), "runs"))
    good = [ordered() for _ in range(80)]
    mixed = [" ".join(rng.sample(t.split(), 120)) for t in good[:8]]
    rows = [(i, t) for i, t in enumerate(good + mixed + [None, ""])]
    found = {r.doc_id: r for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(found[i].per_token for i in range(80)) > max(found[i].per_token for i in range(80, 88))
    assert (found[88].n_tokens, found[88].log_likelihood, found[88].per_token) == (0, 0.0, None)


def test_likelihood_sees_wrong_words_of_like_frequency(spark):
    # Two made-up topics whose words are equally frequent. Only the second word before a verb tells which one fits.
    rng = random.Random(9)
    pairs = [(f"animal{i}", f"sound{i}") for i in range(12)]
    def text(shift):
        return " ".join(f"{pairs[i][0]} often {pairs[(i + shift) % 12][1]} ." for i in rng.choices(range(12), k=30))
    rows = list(enumerate([text(0) for _ in range(150)] + [text(5) for _ in range(5)]))
    found = {r.doc_id: r.per_token for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(found[i] for i in range(150)) > max(found[i] for i in range(150, 155)) + 0.2


def test_likelihood_trains_in_few_tasks_however_many_parts(spark, tmp_path):
    def noted(batches):
        (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
        yield from batches

    rows = [(i, f"made up text number {i % 7}") for i in range(400)]
    parts = spark.createDataFrame(rows, "doc_id long, text string").repartition(40).mapInArrow(noted, "doc_id long, text string")
    network = scoring.train(parts)
    assert len(network.vocabulary.hashes) == 4 + 7
    assert len(list(tmp_path.iterdir())) == 40 + 8  # 40 count words, 8 train


def test_training_step_is_equal_node_by_node_and_level_by_level(monkeypatch):
    rng, learned = np.random.default_rng(4), []
    vocabulary = scoring.Vocabulary(np.arange(40), rng.integers(5, 900, 40), 3, 4)
    ids, around = rng.integers(0, 41, 3000).astype(np.int32), rng.integers(0, 42, (4, 3000)).astype(np.int32)
    for long_run in (0, 1 << 30):
        monkeypatch.setattr(scoring, "LONG_RUN", long_run)
        network, uses = scoring.WindowNetwork(vocabulary), np.zeros(83, np.int64)
        network.learn(ids, around, uses)
        learned.append((network.rows, uses[1:]))
    assert np.allclose(learned[0][0], learned[1][0], atol=1e-5) and (learned[0][1] == learned[1][1]).all()
    assert learned[0][1][40:].sum() == 4 * 3000


def test_training_tasks_grow_with_the_words_for_each_row():
    vocabulary = scoring.Vocabulary(np.arange(9), np.full(9, 3200), 1, 3200)
    assert [scoring.training_tasks(vocabulary, cores) for cores in (4, 150, 300)] == [200, 150, 300]


def test_word_probabilities_sum_to_one():
    counts = np.array([900, 40, 40, 7, 5, 300])
    vocabulary = scoring.Vocabulary(np.arange(6) * 10, counts, 3, 4)
    network = scoring.WindowNetwork(vocabulary)
    network.rows[:vocabulary.size] += np.random.default_rng(1).normal(0, 1, (vocabulary.size, scoring.WIDTH))
    ids = np.arange(7, dtype=np.int32)
    logs = network.log_probabilities(ids, np.ones((4, 7), np.int32))
    logs[vocabulary.rare] += np.log(3)  # three rare words share one leaf
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_quality_on_held_out_labels(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choices("the river ran past old stone houses and quiet fields".split(), k=60))
    rows = [(i, clean() if i % 4 else re.sub(" ", "!!$ ", clean().upper())) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None), (1000, "")], "doc_id long, text string").withColumn("selected", F.lit(7))
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 3)] + [(None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.selected for r in quality.select_documents(docs, labels).collect()}
    held_out = [i for i in range(400) if i % 3]
    assert np.mean([found[i] == bool(i % 4) for i in held_out]) > 0.97
    assert len(found) == 402
    few = quality.select_documents(docs, labels, keep=10).where("selected").count()
    assert few == 10
    assert quality.select_documents(docs.limit(0), labels).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.integers(-30, 30, (300, 16))
    data[50:60] = data[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows + [(400, None), (401, [None] * 16), (None, [1] * 16)], "vec_id long, vector array<int>")
    found = {}
    for r in vector_search.search_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 20))
    for q, best in found.items():
        scores = data @ data[q]
        assert best == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]


def test_search_reads_each_of_many_equal_vectors_once():
    rng = np.random.default_rng(6)
    data = rng.integers(-30, 30, (4096, 16))
    data[rng.permutation(4096)[:1500]] = data[0]
    ids = rng.permutation(4096)
    cells = data // vector_search.CELL * vector_search.CELL + (vector_search.CELL - 1) / 2
    for query in (data[0], *rng.integers(-30, 30, (40, 16))):
        found, scores = vector_search.nearest(query, ids[0], (cells @ query).astype(np.float32), ids, data, 20)
        exact = data @ query
        right = [i for i in np.lexsort((ids, -exact)) if i != 0][:20]
        assert found.tolist() == ids[right].tolist() and scores.tolist() == exact[right].tolist()


def test_personal_data_and_redaction(spark):
    text = "é mail a.b@c.org.x_y@d.com at 10.0.0.300 or 10.0.0.1, card 4111-1111 1111 1111, +1 (555) 010-9999."
    rows = [(0, text), (1, None), (2, ""), (3, "9" * 30_000), (4, "a" * 30_000)]
    rows += [(10 + i, f"badge +1 555 010 77{i:02d} is here") for i in range(9)] + [(30, "badge QX7781-ZT here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, "doc_id", "text")
             .withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()}
    spans = [(s.kind, text[s.start:s.end]) for s in found[0].spans]
    assert spans == [("email", "a.b@c.org.x"), ("email", "_y@d.com"), ("ip", "10.0.0.1"),
                     ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[0].clean == "é mail [EMAIL][EMAIL] at 10.0.0.300 or [IP], card [CARD], [PHONE]."
    assert [s.value for s in found[30].spans] == ["QX7781-ZT"]  # learned from the word before the numbers
    assert not any(found[i].spans for i in (1, 2, 3, 4)) and found[1].clean is None


def test_identifiers_are_learned_from_the_word_before(spark):
    # All numbers and identifiers are made up for this test.
    texts = [f"badge +1 555 010 77{i:02d} is here" for i in range(40)]
    learned = {"badge": ["555-123-4567", "123-45-6789", "00417733", "K7", "x" * 90 + "1"]}
    learned["pass"] = learned["badge"][:4] + ["ZK-99-1"]  # known identifiers make this word a pattern too
    texts += [f"the {word} {value} here" for word, values in learned.items() for value in values]
    texts += [f"version 2.{i} here" for i in range(9)] + ["row 7a badge 5512 K8 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in personal_data.find_personal_data(docs, "doc_id").collect()}
    assert [found[40 + i] for i in range(10)] == [[v] for values in learned.values() for v in values]
    assert not any(found[i] for i in range(50, 59)) and found[59] == ["5512"]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.claimed_slots(names, 1009), sharding.claimed_slots(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after) if a != 9]) < 0.2
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), "id", F.lit(1).alias("shard"))
    placed = sharding.place_rows(rows, "doc_id", names, 1009)
    assert placed.count() == 1000 and placed.where("doc_id is null").select("shard").distinct().count() == 10
    with pytest.raises(ValueError):
        sharding.claimed_slots(names, 1000)


def test_written_shards_hold_whole_documents(spark, tmp_path, monkeypatch):
    rows = [(i if i % 5 else None, f"text {i}", "web", 7) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(sharding, "work_dir", lambda spark, purpose: str(tmp_path / purpose))
    found = sharding.sharded_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "source", "n_chars", "shard"] and found.count() == 300
    written = spark.read.parquet(str(tmp_path / "shards" / "documents"))
    assert sorted(r.text for r in written.collect()) == sorted(r[1] for r in rows)
    assert {(r.doc_id, r.shard) for r in written.collect()} == {(r.doc_id, r.shard) for r in found.collect()}


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    words = {"aa": "the house with three windows and their garden".split(), "bb": "das haus mit drei fenstern und ihrem garten".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 + 34", "aa"), (92, "", None)], "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in language.predict_languages(docs, docs.where("doc_id < 40"), path).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows)
    assert [found[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    assert {r.lang_pred for r in language.predict_languages(docs, docs.limit(0), path).collect()} == {"und"}


def test_word_likelihood_sums_every_segmentation():
    pieces = language.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(5)
    table = rng.random((len(pieces.keys) + 2, 2)) / len(pieces.keys)
    table[pieces.unknown], table[pieces.none] = language.UNKNOWN, 0

    def parts(word):  # every piece of a word: where it begins and ends, and its number
        for a in range(len(word)):
            for b in range(a + 1, min(len(word), a + pieces.longest) + 1):
                codes, _ = language._codes([word[a:b]])
                *_, key = language._keys(codes, b - a)
                yield a, b, int(pieces.numbers(key, pieces.unknown if b == a + 1 else pieces.none)[0])

    def cuts(word, at=0):  # every segmentation, as its piece numbers
        if at == len(word):
            yield ()
        for a, b, piece in parts(word):
            if a == at and piece != pieces.none:
                yield from ((piece, *rest) for rest in cuts(word, b))

    short = ["the", "House", "\u0416x", "a"]
    long = ["transportation" * 8, "\u4e16\u754c" * 500]
    logs = language.Lattice(pieces, long + short).likelihoods(table)
    weight, uses = np.ones((len(short), 2)), np.zeros_like(table)
    for word, found in zip(short, logs[len(long):]):
        ways = list(cuts("\u2581" + word.lower()))
        chances = np.array([np.prod(table[list(way)], axis=0) for way in ways])
        assert np.allclose(found, np.log(chances.sum(0)))
        for way, share in zip(ways, chances / chances.sum(0)):
            np.add.at(uses, list(way), share)
    assert np.allclose(language.Lattice(pieces, short).expected(table, weight), uses)
    for word, found in zip(long, logs):  # the plain forward sum, in logarithms
        word = "\u2581" + word
        sums = np.full((len(word) + 1, 2), -np.inf)
        sums[0] = 0
        for a, b, piece in sorted(parts(word)):
            if piece != pieces.none:
                sums[b] = np.logaddexp(sums[b], sums[a] + np.log(table[piece]))
        assert np.allclose(found, sums[-1])


def test_benchmark_text_is_found_exactly(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "")], "item_id long, text string")
    rows = [(0, f"x {item.upper()}, y"), (1, "alpha beta gamma delta epsilon zeta eta theta iota"), (2, "a short-item; short item"),
            (3, None), (4, ""), (0, "another text with the same id")]
    found = decontamination.find_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found) == [
        (0, 6, 0, ()), (0, 14, 12, ("1",)), (1, 9, 0, ()), (2, 5, 4, ("2",)), (3, 0, 0, ()), (4, 0, 0, ())]


def test_pipeline_stages(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = corpus_pipeline.read(spark, data, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, data), name)
        assert docs.columns == before.columns
    assert 0 < docs.count() < before.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).select("doc_id").distinct().count() == docs.count()
    empty = before.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, data).count() == 0
