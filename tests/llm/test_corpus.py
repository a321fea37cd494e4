"""The corpus jobs against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordercraft.llm import bpe, encoding, katz, language_id, mixing, near_dup, queries, records, repeats, toxicity, trie_dedup, vantage

SCHEMA = "doc_id long, text string, lang string, source string, size string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _rows():
    """Made-up documents: copies, edited copies, shared passages, odd texts, a repeated row."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:10], texts[10:20], strict=True)]
    long = " ".join(rng.choice(words) for _ in range(150))
    for _ in range(75):  # more than one index list of the near-duplicate join holds in full
        edited = long.split()
        edited[rng.randrange(150)] = "edit"
        texts.append(" ".join(edited))
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1].upper(), "", " \n", None, None, "A", "één Σας <|endoftext|>!", "日本 \x1c x"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


LIBRARY = Tokenizer.from_file(VOCABULARY)


def _ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_records_come_back(spark, docs, rows, empty, scratch_dir):
    folder = f"file://{scratch_dir}/records"
    manifest = records.write_records(docs, VOCABULARY, folder, 2).collect()
    got = sorted(map(tuple, records.read_records(spark, folder).collect()), key=lambda r: r[1])
    start = 0
    for (doc_id, text, *_), found in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.array([*_ids(text), 2], "<u4")
        assert found == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = manifest[0]["path"]
    offsets = records.index(path)[::-1, 1].tolist()
    assert list(records.payloads(path, offsets)) == list(records.payloads(path))[::-1]
    records.write_records(empty, VOCABULARY, f"{folder}-empty", 2)
    assert records.read_records(spark, f"{folder}-empty").count() == 0


def test_bpe_equals_the_library(spark, docs, rows, empty, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    digests = {r.doc_id: r for r in queries.bpe_round_trip(spark, scratch_dir).collect()}
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, VOCABULARY).collect()}
    library = Tokenizer.from_file(VOCABULARY)
    for doc_id, text, *_ in rows:
        ids = _ids(text)
        assert got[doc_id].ids == ids
        back = library.decode(ids, skip_special_tokens=False)
        assert got[doc_id].decoded == back
        told = digests[doc_id]
        assert told.n_tokens == len(ids)
        assert told.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert told.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
    assert bpe.encode_and_decode(empty, VOCABULARY).count() == 0


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    got = trie_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) == trie_dedup.drop_duplicates(docs).count()
    assert trie_dedup.drop_duplicates(docs).columns == docs.columns
    assert trie_dedup.exact_duplicates(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    found = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"))
    for r in found.collect():
        assert abs(r.taken - r.target) <= 1 and r.target <= 3 * r.size + 1e-6
    assert mixing.mix(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets, root = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        root[doc_id] = doc_id
    for _ in range(3):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs).collect()}
    assert got == {(i, len(sets[i]), root[i]) for i in sets}
    assert near_dup.near_duplicates(empty).count() == 0


def test_sparsely_linked_copies(spark, monkeypatch):
    """Many edited copies of one text, few of them similar enough: no link may be missed, in any block."""
    monkeypatch.setattr(near_dup, "BLOCK", 40)
    rng = random.Random(8)
    text = [f"w{i}" for i in range(150)]
    made_up = []
    for k in range(220):
        words = text.copy()
        for _ in range(3):
            words[rng.randrange(150)] = f"edit{k}"
        made_up.append((k, " ".join(words)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for _, t in made_up]
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert 1 < len(set(root)) < len(root)
    found = near_dup.near_duplicates(spark.createDataFrame(made_up, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_rows_with_shared_or_null_ids(spark):
    """Copies go and other texts stay, whatever their ids; a mix takes no row more often than its passes."""
    text = " ".join(f"w{i}" for i in range(100))
    data = [(1, text), (2, f"{text} end"), (2, "another text with the same id"), (None, f"{text} close"), (None, "a text without id")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in data], "doc_id long, text string, source string")
    assert {r.text for r in near_dup.drop_near_duplicates(docs).collect()} == {data[0][1], data[2][1], data[4][1]}
    # One source alone is taken once as a whole.
    assert sorted(r.text for r in mixing.mixed_documents(docs).collect()) == sorted(t for _, t in data)


def test_repeated_passages(spark, docs, rows, empty, scratch_dir):
    first, want = {}, {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for i, text in sorted(texts.items()):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            if first.setdefault(text[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = True
        want[i] = np.frombuffer(text, np.uint8)[~gone].tobytes(), np.flatnonzero(gone).tolist()
    got = {
        r.doc_id: (bytes(r.kept), [at for s in r.removed for at in range(s.start, s.start + s.size)])
        for r in repeats.remove_repeats(docs).collect()
    }
    assert got == want and sum(len(gone) for _, gone in want.values()) > 1000
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    told = {r.doc_id: (r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, scratch_dir).collect()}
    assert told == {i: (len(gone), hashlib.sha256(kept).hexdigest()) for i, (kept, gone) in want.items()}
    assert repeats.remove_repeats(empty).count() == 0


def test_backoff_probabilities_sum_to_one(spark, empty):
    """The probabilities of all texts of every length add up to one."""
    train = ["a b a b a c", "b a b a a b", "c a b", "a b d", None]
    words = ["a", "b", "c", "d", "unseen"]
    tests = ["", *words, *(f"a {x}" for x in words), *(f"a {x} {y}" for x in words for y in words)]
    data = [(i, t) for i, t in enumerate(train)] + [(100 + i, t) for i, t in enumerate(tests)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = {r.doc_id: r for r in katz.score(docs, F.col("doc_id") < 100).collect()}
    assert got[104].n_known == 2 and got[105].n_known == 1 and got[105].n_tokens == 2 and got[4].n_tokens == 1
    chance = {t: 10 ** got[100 + i].score for i, t in enumerate(tests)}
    # How much likelier a text gets when y follows its last word x; summed over all ways to go on.
    on = np.array([[chance[f"a {x} {y}"] / chance[f"a {x}"] for y in words] for x in words])
    endings = np.linalg.solve(np.eye(len(words)) - on, np.ones(len(words)))
    assert chance[""] + np.dot([chance[w] for w in words], endings) == pytest.approx(1, abs=1e-5)
    # 23 training tokens, among them one "d" and five ends; one more is added for each of 5 kinds and for unseen words.
    assert got[104].base_score == pytest.approx(np.log10((1 + 1) / (23 + 6)) + np.log10((5 + 1) / (23 + 6)))
    assert katz.score(empty, F.lit(True)).count() == 0


def test_backoff_weight_of_a_frequent_pair(spark):
    n = 409_200
    docs = spark.createDataFrame([(1, "a b " * n + "c"), (2, "a c")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in katz.score(docs, F.col("doc_id") == 1).collect()}
    total = 2 * n + 2
    one, two = (katz.Discounts(np.array([types, total, single, 0, 0, 0, 0, 0.0])) for types, single in ((4, 2), (5, 3)))
    once, often = np.array([1]), np.array([n])
    weight = (1 - two(often) / n) / (1 - one(often) / total)
    want = np.log10(two(once)) + np.log10(weight * one(once) / total) + np.log10(two(once))
    assert got[2] == pytest.approx(want[0], abs=1e-6)


def test_language(docs, spark, empty):
    # Made-up labelled lines in two alphabets' habits.
    lines = [(i, t, k, None, None) for i, (t, k) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)]
    samples = language_id.sample(spark.createDataFrame(lines, SCHEMA))
    asked = spark.createDataFrame([(1, "the dog"), (2, "und der hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict(asked, samples).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language_id.sample(empty) == () and language_id.predict(docs, ()).where("lang_pred != 'und'").count() == 0


def test_languages_of_long_texts_are_learned(spark):
    # Made-up languages: one text each, one of many short texts; junk without letters has none.
    data = [("long " * 40_000, "aa"), ("book " * 40_000, "bb"), *((f"brief {i}", "cc") for i in range(900)), ("12 !", "dd")]
    samples = dict(language_id.sample(spark.createDataFrame([(i, *r) for i, r in enumerate(data)], "doc_id long, text string, lang string"), 3000))
    assert {k: len(v) for k, v in samples.items()} == {"aa": 3000, "bb": 3000, "cc": 3000}
    # What a long text gives comes from all over it.
    parts = [(1, "".join(f"{chr(97 + i)} " * 10_000 for i in range(20)), "aa")]
    (_, text), = language_id.sample(spark.createDataFrame(parts, "doc_id long, text string, lang string"), 3000)
    assert len(set(text) - {" ", "\n"}) > 2


def test_corpus_without_labels_is_kept(spark):
    docs = spark.createDataFrame([(1, "the dog", None), (2, "日本", None), (3, None, None), (4, "12 !", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_nearest_vectors(spark, scratch_dir):
    rng = np.random.default_rng(1)
    data = [(i, rng.normal(size=4).tolist()) for i in range(600)] + [(600 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(200)]
    data += [(900, None), (901, [0.0] * 4), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {}
    for r in vantage.nearest(vectors, F.col("vec_id") % 50 == 0, f"file://{scratch_dir}/shards").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, points = np.array([i for i, _ in data[:800]]), np.array([v for _, v in data[:800]])
    for i in range(0, 800, 50):
        away = np.sqrt(((points - points[i]) ** 2).sum(1))
        assert got[i] == [int(ids[j]) for j in np.lexsort((ids, away)) if ids[j] != i][:10]


def test_toxicity(spark, empty):
    # Made-up insults stand for a toxic vocabulary.
    data = [(i, f"word{i % 7} plain text" + (" grumblefool" if i % 4 == 0 else ""), int(i % 4 == 0), i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, *_ in data] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in data], "doc_id long, toxic int, odd int")
    chain = toxicity.train(docs, labels, ["odd", "toxic"])
    got = {r.doc_id: r.p_toxic for r in toxicity.score(docs, chain, ["odd", "toxic"]).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in data) and got[999] < 0.5
    assert toxicity.train(empty, labels, ["toxic"]) is None


def test_pipeline_keeps_one_of_each_text(spark, scratch_dir):
    """Made-up corpus of one source, so the mix takes everything once that the stages before it keep."""
    rng = random.Random(5)
    texts = {i: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(60)) for i in range(12)}
    copies = {20: texts[3].replace(" ", "  "), 21: texts[4] + " once more", 22: texts[5].split(" ", 1)[1]}
    dropped = {30: None, 31: "", 32: "12 34 - 56"}
    rows = [(i, t, "en", "web") for i, t in (texts | copies | dropped).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # Of exact copies the longer text stays, of near copies the smaller id.
    assert sorted(got) == sorted(set(texts) - {3} | {20})
    assert all(got[i].ids == _ids((texts | copies)[i]) for i in got)


def test_languages_in_many_scripts(spark):
    """Made-up languages whose letters come from different scripts, three of them from the same one."""
    rng = random.Random(9)
    scripts = {"en": "abcdefghijklmnop", "de": "abcdefghijklmäöü", "fr": "éèabcdefghijklmç", "ru": "".join(map(chr, range(0x430, 0x450))),
               "el": "".join(map(chr, range(0x3B1, 0x3CA))), "zh": "".join(map(chr, range(0x4E00, 0x5200))),
               "ja": "".join(map(chr, range(0x4F00, 0x5000))) + "".join(map(chr, range(0x3042, 0x3090))),
               "ko": "".join(map(chr, range(0xAC00, 0xB100))), "ar": "".join(map(chr, range(0x627, 0x64B)))}
    words = {k: ["".join(rng.choice(s) for _ in range(rng.randint(2, 6))) for _ in range(300)] for k, s in scripts.items()}
    made_up = [(i, " ".join(rng.choice(words[k]) for _ in range(60)), k) for i, k in enumerate(list(scripts) * 30)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.sample(docs.where("doc_id < 135"), 12_000)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: k for i, _, k in made_up}


def test_mixed_documents_keep_clashing_columns(spark):
    """A source far below its share repeats; columns with the names of working columns stay as they are."""
    names = ["_row", "_passes", "_pass", "size", "row", "place", "_key", "from"]
    data = [(i, f"word{i} " * (1 + i % 4), "small" if i < 5 else None, *[i] * len(names)) for i in range(200)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    rows = mixing.mixed_documents(docs).collect()
    assert rows[0].__fields__ == docs.columns and all(tuple(r)[3:] == (r.doc_id,) * len(names) for r in rows)
    taken = {r.doc_id: -(-r.taken // r["size"]) for r in mixing.mix(docs).collect()}
    assert {i: sum(r.doc_id == i for r in rows) for i in taken} == taken and taken[0] == 3


@pytest.mark.parametrize("drop", [trie_dedup.drop_duplicates, near_dup.drop_near_duplicates])
def test_duplicate_stages_keep_clashing_columns(spark, drop):
    """One row of each text stays; columns with the names of working columns stay as they are."""
    names = ["_row", "_row_", "_digest", "digest", "of", "keep_id", "turn", "row", "component_id", "a.b"]
    data = [(i, " ".join(f"word{i % 20}x{k}" for k in range(9)), *[i] * len(names)) for i in range(60)]
    docs = spark.createDataFrame([*data, data[5]], "doc_id long, text string, " + ", ".join(f"`{n}` long" for n in names))
    rows = drop(docs).collect()
    assert rows[0].__fields__ == docs.columns and sorted(map(tuple, rows)) == data[:20]


def test_backoff_scores_keep_ids(spark):
    docs = spark.createDataFrame([(-1, "a b"), (None, "a b"), (0, "c"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in katz.score(docs, F.lit(True)).collect()) == ["-1", "0", "None", "None"]


def test_texts_share_calls_of_the_library(monkeypatch):
    """New words of many texts are encoded together; odd letters, signs and spaces (made up) give the library's ids."""
    with open(VOCABULARY, encoding="utf-8") as f:
        words = encoding.word_ids.__wrapped__(f.read(), "<u4")
    calls = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(words, "tokenizer", Counted(words.tokenizer))
    monkeypatch.setattr(words, "normal", Counted(words.normal))
    signs = ["İ***", "é,", "H\u0331!", "ΣΑΣ.", "don't", "x'S", "<|endoftext|>.", "a\x0bb\x1cc\xa0d", "日本!", "0.5%", "-" * 90]
    texts = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}q {signs[i % 11]}\r\nThe, \tÉt{'é' * (i % 7)}" for i in range(400)]
    texts += [None, "", " \n"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.texts(pa.array(texts))]
    assert got == [_ids(t) for t in texts]
    assert len(calls) < 10 and sum(calls) < 40
    monkeypatch.setattr(encoding, "GROUP_BYTES", 100)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.texts(pa.array(texts))] == got


def test_word_caches_stay_small(monkeypatch):
    """Caches forget old words when they turn over, and texts without spaces leave nothing behind."""
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    words, kept = encoding.word_ids(vocabulary, "<u4"), bpe._Words(vocabulary)
    monkeypatch.setattr(words, "limit", 40)
    kept.limit = 20
    for i in range(200):
        text = f"common {chr(97 + i % 26) * (1 + i // 26)} {'x' * (100 + i)}. {'Ab' * 50}"
        assert np.frombuffer(words.text(text), "<u4").tolist() == _ids(text)
        assert len(words) < 40 and max(map(len, words)) <= 64
        kept.age()
        assert [i for w in text.split() for i in np.frombuffer(kept[w][0], np.int32).tolist()] == _ids(text)
        assert len(kept) <= 20 and max(map(len, kept)) <= 64
