"""Each operator against brute force, exact round trips or held-out accuracy, on small made-up rows with odd cases."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import (lines, merge_dropout, mixing, near_duplicates, pivot_search, quality, repeated_passages, token_counts,
                          token_files, vantage_trees)
from sitelens.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, source string, n_chars long, score string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Invented words in near copies, exact copies, shared lines and passages, with empty, blank, null and long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared, passage = " A line that many of these documents hold " + text(6), text(60)
    texts = [text(rng.randint(1, 120)) for _ in range(60)] + [None, "", "  \n ", "\n\n", "one", "x" * 5000, text(9000)]
    base = text(150).split()
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += [" ".join(base)] * 5
    texts += [f"{text(20)}\n{shared}\n{text(5)}\n{passage}" for _ in range(8)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 5}", None if t is None else len(t), "kept out")
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 4)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_of_one_text_rarely_meet_each_other(spark, monkeypatch):
    """Invented words, four of them replaced in each copy but one: all link through that one."""
    rng = random.Random(3)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(300):
        copy = list(base)
        for k in rng.sample(range(150), 0 if i == 7 else 4):
            copy[k] = f"own{i}x{k}"
        rows.append((i, " ".join(copy)))
    met, apart = [], near_duplicates._apart

    def counted(*args):
        met.append(apart(*args).count())
        return apart(*args)

    monkeypatch.setattr(near_duplicates, "_apart", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and met[0] < 30


def repeated_words(texts):
    """Words of each text that lie in 50 words which another text has too, by comparing all windows."""
    words = {i: WORD.findall(t.translate(LOWER)) for i, t in texts.items()}
    holders = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            holders[tuple(w[k:k + 50])].add(i)
    expected = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            if len(holders[tuple(w[k:k + 50])]) > 1:
                expected[i].update(range(k, k + 50))
    return expected


def passage_words(docs):
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    return found


def test_repeated_passages_match_all_windows(docs, texts):
    assert passage_words(docs) == repeated_words(texts)


def test_repeated_passages_around_a_common_shorter_text(spark):
    """Made-up documents all hold one text of 45 words; pairs share 10 more words after, before or on both sides of it."""
    rng = random.Random(8)

    def text(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    common, texts = text(45), {}
    for pair in range(150):
        before, after = ((0, 10), (10, 0), (5, 5))[pair % 3]
        shared = text(before) + common + text(after)
        for i in (2 * pair, 2 * pair + 1):
            texts[i] = " ".join(text(20) + shared + text(20))
    texts |= {1000: "again " * 70, 1001: " ".join(text(9)) + " again" * 60}
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.also_in) for r in found) == [(i, 55, i ^ 1) for i in range(300)] + [(1000, 70, 1001), (1001, 60, 1000)]


@pytest.mark.parametrize("broadcast_bytes, shard_keys", [(64 << 20, 200_000), (1, 1)])
def test_line_dedup_matches_counting(docs, texts, broadcast_bytes, shard_keys):
    def key(line):
        return line.strip("\x20\t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    found = lines.drop_repeated_lines(docs, broadcast_bytes=broadcast_bytes, shard_keys=shard_keys).collect()
    assert sum(r.n_dropped for r in found) > 5
    for r in found:
        before = texts[r.doc_id].split("\n")
        kept = [x for x in before if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert ((r.text or ""), r.n_lines, r.n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    sizes, bits, number = lines.build_hash(keys)
    assert sorted(number) == list(range(len(keys)))
    hit, at = lines.find(keys, sizes, bits)
    assert len(hit) == len(keys) and (at == number).all()


def test_mix_comes_near_targets(docs):
    rows = mixing.mix_report(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert abs(sources["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6 * rows["size"].sum()
    assert ((sources["taken"] - sources["target"]).abs() <= sources["most"]).all() and (rows["taken"] <= 2 * rows["size"]).all()
    copies = mixing.mix_documents(docs)
    assert copies.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in copies.collect()) == rows["taken"].sum()
    numbered = mixing.mix_documents(docs, number="copy")
    assert numbered.select("doc_id", "copy").distinct().count() == numbered.count() == copies.count() > numbered.where("copy = 0").count()


def test_mix_is_a_pareto_sample(spark):
    """Made-up sources of short and long texts, against expected copies found by bisection and one sorted list of ranks."""
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * rng.choice((0, 3, 40, 900)), "abcd"[min(i % 7, 3)]) for i in range(6000)], "doc_id long, text string, source string")
    rows = mixing.mix_report(docs, seed=5).join(docs.select("doc_id", "source"), "doc_id")
    rows = rows.withColumn("u", (F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 11) + 0.5) / float(1 << 53)).toPandas()
    for _, part in rows.groupby("source"):
        size, target = part["size"].to_numpy(), part["target"].iloc[0]
        digits = np.array([len(f"{n:b}") for n in size])
        low, high = 0.0, 2.0
        for _ in range(100):
            level = (low + high) / 2
            low, high = (level, high) if (np.minimum(2, digits * level) * size).sum() < target else (low, level)
        expected = np.minimum(2, digits * high)
        whole = np.floor(expected + 1e-9)
        chance = np.maximum(expected - whole, 0)
        open_ = np.flatnonzero(chance > 0)
        u = part["u"].to_numpy()[open_]
        order = open_[np.argsort(u / (1 - u) * (1 - chance[open_]) / chance[open_])]
        end = np.cumsum(size[order])
        copies = whole.copy()
        copies[order[end - size[order] / 2 <= target - (whole * size).sum()]] += 1
        assert (part["taken"] == copies * size).all()
        for n in (3, 40, 900):
            assert abs(copies[size == n].mean() - expected[size == n][0]) < 0.12


def test_token_files_stand_in_order(spark):
    """The first file holds the smallest ids, though its made-up texts are the shortest."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', cast(id as int))").alias("text"))
    path = run_folder(spark, "test-token-files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    blocks = spark.read.parquet(f"{path}/blocks").select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"), "start", "doc_ids").collect()
    assert len({b.file for b in blocks}) > 1
    assert [i for b in sorted(blocks, key=lambda b: (b.file.rsplit("/", 1)[1], b.row)) for i in b.doc_ids] == list(range(400))


def test_token_files_and_counts_match_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = run_folder(spark, "test-token-files")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"))
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), slice_bytes=2000).collect()}
    start = 0
    for i in sorted(texts):
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert found[i] == (start, [*ids, 2]) and counts[i] == len(ids)
        start += len(ids) + 1


@pytest.mark.parametrize("counts", [[5], [1, 1], [2 ** k for k in range(30)], list(range(1, 3000))])
def test_huffman_round_trip(counts):
    bits = token_files.code_lengths(np.array(counts))
    assert bits.max() <= token_files.MAX_BITS and sum(2.0 ** -bits) <= 1
    code = token_files.Code(np.arange(len(counts)) * 7, bits)
    ids = np.random.default_rng(3).integers(0, len(counts), 3001) * 7
    words, checkpoints = code.encode(ids)
    assert (code.decode(words.tobytes(), checkpoints, len(ids)) == ids).all()


def test_merge_dropout_varies_and_decodes(docs, texts):
    model = tokenizer("piece_bpe_32k.model")
    plain, one, two = (merge_dropout.encode_pieces(docs, model, p, seed) for p, seed in ((0.0, 0), (0.2, 1), (0.2, 2)))
    ids = [{r.doc_id: r.ids for r in x.select("doc_id", "ids").collect()} for x in (plain, one, two)]
    assert ids[0] != ids[1] != ids[2]
    for x in (plain, one):
        assert {r.doc_id: r.text for r in merge_dropout.decode_pieces(x, model).select("doc_id", "text").collect()} == texts
    checked = merge_dropout.encode_pieces(docs, model, 0.2, 1, check=True)
    assert checked.where("lossless").count() == len(texts) and {r.doc_id: r.ids for r in checked.select("doc_id", "ids").collect()} == ids[1]
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    assert all(np.frombuffer(ids[0][i], "<u4").tolist() == library.encode(t) for i, t in texts.items())


def test_words_side_by_side_match_one_by_one(texts):
    encoder = merge_dropout.DropoutEncoder(tokenizer("piece_bpe_32k.model"))
    words = sorted({w for t in texts.values() for w in t.split(" ")} | {"internationalisation", "日本語", "😀😀", "a▁b", "xyzzy" * 9})
    raw, rng = [(" " + w).encode() for w in words], random.Random(3)
    encoder.draws = np.array([sum(1 << k for k in range(64) if rng.random() < 0.2) for _ in raw], np.uint64)
    found = []
    for first, lengths, ids in (learn(np.arange(len(raw)), raw) for learn in (encoder._learn, encoder._learn_each)):
        flat = np.concatenate(ids)
        found.append([flat[a:a + n].tolist() for a, n in zip(first, lengths)])
    assert found[0] == found[1]


def test_merge_dropout_draws_for_every_occurrence(spark):
    """One word often, short and long, in documents and copies with equal texts: segmentations follow the skips' odds."""
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for word in ("information", "internationalisation-of-information"):
        text = " ".join([word] * 400)
        docs = spark.createDataFrame([(i, text, c) for i in range(5) for c in range(2)], "doc_id long, text string, copy int")
        encoded = merge_dropout.encode_pieces(docs, model, 0.1)
        assert len({bytes(r.ids) for r in encoded.collect()}) == 10
        assert encoded.select("doc_id", "copy", "ids").exceptAll(merge_dropout.encode_pieces(docs.repartition(3), model, 0.1).select("doc_id", "copy", "ids")).isEmpty()
        pieces = [library.id_to_piece(np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()]
        sampled = [library.encode(text, out_type=str, enable_sampling=True, alpha=0.1, nbest_size=-1) for _ in range(10)]
        found, expected = ([w.strip() for p in x for w in " ".join(p).split("▁")[1:]] for x in (pieces, sampled))
        assert len(set(found)) > 20
        ours, theirs = (Counter(len(w.split()) for w in x) for x in (found, expected))
        assert sum(abs(ours[n] - theirs[n]) for n in ours | theirs) < 0.15 * len(found)


def test_quality_tells_shouted_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(40)]
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words), "s", 200, "x"))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None)], SCHEMA)
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    held = [r for r in scored if r.doc_id % 5 == 0 and r.doc_id < 1000]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held]) > 0.95 and all(0 <= r.score <= 1 for r in scored)


def test_vector_searches_match_all_products(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(600, 8)).round(1)
    v[50:60] = v[40]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(700, None), (750, [None] * 8), (800, [float("nan")] * 8), (850, [1.0]), (None, v[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(v * 256)
    for found, every, k, m in ((pivot_search.search_exact(table, 50, 5, 256), 50, 5, whole), (vantage_trees.search_trees(table, 20, 7, relax=1.0), 20, 7, v)):
        expected = [(q, n + 1, int(j)) for q in range(0, 600, every)
                    for n, j in enumerate([j for j in np.lexsort((np.arange(600), -(m @ m[q]).round(9))) if j != q][:k])]
        got = sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect())
        assert [x[:2] for x in got] == [x[:2] for x in expected]
        assert np.mean([a == b for a, b in zip(got, expected)]) > (0.999 if m is whole else 0.95)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, label int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    path = run_folder(spark, "test-token-files")
    token_files.write_token_files(empty, path, tokenizer("byte_bpe_50k.json"))
    for found in (near_duplicates.near_duplicates(empty), repeated_passages.repeated_passages(empty), lines.drop_repeated_lines(empty),
                  mixing.mix_report(empty), mixing.mix_documents(empty), token_files.read_token_files(spark, path),
                  token_counts.count_tokens(empty, tokenizer("byte_bpe_50k.json")), quality.score_quality(empty, quality.train_quality(empty, labels)),
                  merge_dropout.encode_pieces(empty, tokenizer("piece_bpe_32k.model")), pivot_search.search_exact(vectors, 50, 5),
                  vantage_trees.search_trees(vectors, 20, 20)):
        assert found.count() == 0
