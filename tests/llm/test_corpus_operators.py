"""Corpus operators against plain Python on small made-up documents with odd rows."""

import base64
import hashlib
import itertools
import json
import os
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import bpe, exact_dedup, graph_ann, line_dedup, mixing, near_dedup, pii, queries, token_store, toxicity, warc
from millwright.llm.common import labelled_texts, stored
from millwright.session import fresh_folder

LONG = "word " * 30_000
#: Made up for these tests: nulls, empty and very long texts, ties and repeated rows.
TEXTS = [
    (3, "Hello  World\nshared\nend"), (1, "Hello World\tshared end"), (2, None), (4, ""), (5, LONG), (5, LONG),
    (None, "Ünï 'code' <|endoftext|> àb à b  c"), (7, "Hello  World\nshared\nend"), (8, "SHARED \nÉ\né\n\n"),
]
SCHEMA = "doc_id long, text string, kept string, digest string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    """With extra columns named like those that operators use or return."""
    return stored(spark.createDataFrame([(i, t, "own", "own", 1) for i, t in TEXTS], SCHEMA), "test-documents")


def test_exact_copies_and_a_second_batch(spark, docs):
    index = exact_dedup.DigestIndex(spark, fresh_folder(spark, "index"), buckets=4)
    rows = exact_dedup.mark_copies(docs, index, carry=True).collect()
    assert len(rows) == len(TEXTS) and sum(r.kept for r in rows) == 5
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].keep_id for i in (1, 3, 7, 2, 4, 5, None)] == [1, 1, 1, 2, 2, 5, None]
    assert by_id[3].group_size == 3 and by_id[3].digest == "own"
    assert by_id[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    later = spark.createDataFrame([(0, "Hello World shared end"), (9, "new")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.mark_copies(later, index).collect()}
    assert found == {0: (1, False), 9: (9, True)}
    assert exact_dedup.mark_copies(docs.limit(0), index).isEmpty()


def test_shared_lines(docs):
    rows = line_dedup.drop_shared_lines(docs, min_documents=3).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert len(rows) == len(TEXTS)
    assert found[3] == ("Hello  World\nend", 3, 1)
    assert found[8] == ("É\né\n\n", 5, 1)
    assert found[2] == found[4] == ("", 1, 0)
    assert found[5] == (LONG, 1, 0)
    assert line_dedup.drop_shared_lines(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_like_whole_texts(docs, tokenizers_folder, name):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_folder, name)
    library = Tokenizer.from_file(path)
    for r in bpe.decode_texts(bpe.encode_texts(docs, path), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_met_before_a_fresh_start_keep_their_ids(tokenizers_folder, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 2_000)
    own = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(tokenizers_folder, "word_bpe_49k.json")))
    text = " ".join(f"Sea{chr(97 + i % 26)}, {'calm' * (i % 3)}! x{i}\nÉa." for i in range(300))
    want = own.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == want == np.frombuffer(own.encode(text), "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counted_words_are_remembered_beyond_what_their_ids_would_take(tokenizers_folder, monkeypatch, name):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 2_000)
    own = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(tokenizers_folder, name)))
    model, met = own.words.model, []
    own.words.model = SimpleNamespace(tokenize=lambda word: met.append(word) or model.tokenize(word))
    letters = [chr(97 + i) for i in range(20)]
    text = ", ".join(f"sea{a}{b}" for a in letters for b in letters)
    want = len(own.tokenizer.encode(text, add_special_tokens=False).ids)
    count = lambda: [n for part in own.count_all(pa.array([text])) for n in part.to_pylist()]
    assert count() == [want]
    first = len(met)
    assert first >= 400
    assert count() == [want] and len(met) == first
    monkeypatch.setattr(bpe, "COUNTED_LETTERS", 500)
    assert [n for part in own.count_all(pa.array(["", text + " new", "mill"])) for n in part.to_pylist()] == [0, want + 1, 1]
    assert count() == [want]


def test_spellings_of_a_word_are_encoded_once(tokenizers_folder):
    own = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(tokenizers_folder, "word_bpe_49k.json")))
    texts = ["Mill mill, MILL.\nmill;", "", "Ágil ágil! (mill) mill's", " \tmill "]
    want = [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    found = [np.frombuffer(i.as_py(), "<u4").tolist() for part in own.encode_all(pa.array(texts)) for i in part]
    assert found == want
    assert [n for part in own.count_all(pa.array(texts)) for n in part.to_pylist()] == [len(ids) for ids in want]
    assert set(own.words) == {"mill", "ágil", "(mill)", "mill's", "", ",", ".", ";", "!"}


def test_words_before_marks_are_encoded_once_with_their_blank(tokenizers_folder):
    own = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(tokenizers_folder, "byte_bpe_50k.json")))
    texts = ["a mill, a mill. A mill", "", "a mill's 12%", "\n\na mill<|endoftext|>"]
    want = [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    found = [np.frombuffer(i.as_py(), "<u4").tolist() for part in own.encode_all(pa.array(["x", *texts])[1:]) for i in part]
    assert found == want
    assert [n for part in own.count_all(pa.array(texts)) for n in part.to_pylist()] == [len(ids) for ids in want]
    assert set(own.words) == {"a", " mill", ",", " a", ".", " A", "'s", " 12", "%", "\n\na", "<|endoftext|>"}


@pytest.mark.parametrize("added", [[], ["mill"], ["l.m", "7%"], [" ", "!"]])
def test_cuts_hold_between_words_and_marks(tokenizers_folder, added):
    spec = json.loads(bpe.read_tokenizer(os.path.join(tokenizers_folder, "byte_bpe_50k.json")))
    flags = dict.fromkeys(["single_word", "lstrip", "rstrip", "normalized", "special"], False)
    spec["added_tokens"] += [{"id": 50_257 + i, "content": c, **flags} for i, c in enumerate(added)]
    own = bpe.FragmentEncoder(json.dumps(spec))
    # Made-up texts of words, numbers, marks and special tokens side by side.
    parts = [" ", "\n", "mill", "L", "é", "ß", "µ", "7", "42", "²", "'", "'s", "'ll", ".", "!", "%", "--", "…", "\u0301", "<|endoftext|>", "<|"]
    random = np.random.default_rng(6)
    for _ in range(2_000):
        text = "".join(random.choice(parts, random.integers(1, 30)))
        ids = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text


def test_batches_larger_than_what_is_held(spark, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    table = spark.range(1_700).selectExpr("id AS doc_id", "concat('sea ', repeat('x ', int(id % 5))) AS text").coalesce(1)
    assert all(r.n_tokens == 1 + r.doc_id % 5 and r.decoded.startswith("sea") for r in bpe.encode_texts(table, path, decode=True).collect())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cuts_hold_beside_any_white_space(tokenizers_folder, name):
    own = bpe.FragmentEncoder(bpe.read_tokenizer(os.path.join(tokenizers_folder, name)))
    # Made-up texts of letters that share bytes with white space, marks, and special tokens.
    parts = [" ", "  ", "\n", "\t", "a", "B", "7", "à", "é", "\xa0", "\u2003", "中", "😀", "\u0300", "'s", "-", "<|endoftext|>"]
    random = np.random.default_rng(5)
    for _ in range(3_000):
        text = "".join(random.choice(parts, random.integers(1, 40)))
        ids = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text


def test_rising_sequences_round_trip():
    for values in ([], [0], [5, 5, 5], [0, 1 << 40], sorted(np.random.default_rng(1).integers(0, 9_999, 500).tolist())):
        coded = token_store.EliasFano(*token_store.EliasFano.encode(np.array(values, np.int64)), len(values))
        assert coded.values(0, len(values)).tolist() == values == [coded[i] for i in range(len(values))]


def test_token_shards_round_trip(spark, docs, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = bpe.FragmentEncoder(bpe.read_tokenizer(path)).tokenizer
    shards = stored(token_store.write_tokens(docs, fresh_folder(spark, "shards"), path, shards=3), "shard-list")
    want, start = [], 0
    for _, i, text in sorted((i is None, i, t or "") for i, t in TEXTS):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = [tuple(r) for r in token_store.read_tokens(spark, shards).collect()]
    assert sorted(found, key=lambda r: r[1]) == want
    for run, at_once in ((2, 1 << 20), (100, 10)):
        parts = [b for s in shards.where("documents > 0").collect() for b in token_store.read_shard(s.path, 0, at_once, run)]
        assert sorted(r["ids_crc32"] for b in parts for r in b.to_pylist()) == sorted(r[3] for r in want)
    none = stored(token_store.write_tokens(docs.limit(0), fresh_folder(spark, "shards"), path), "shard-list")
    assert token_store.read_tokens(spark, none).isEmpty()


def test_many_documents_without_ids_keep_their_places(spark, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    table = spark.range(900).selectExpr("IF(id % 3 = 0, id, NULL) AS doc_id", "repeat('x ', int(id % 7)) AS text")
    shards = stored(token_store.write_tokens(table, fresh_folder(spark, "shards"), path, shards=5), "shard-list")
    rows = sorted(token_store.read_tokens(spark, shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [*range(0, 900, 3), *[None] * 600]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()


def test_selects_far_into_a_sequence():
    values = np.cumsum(np.random.default_rng(2).integers(0, 3_000, 150_000))
    coded = token_store.EliasFano(*token_store.EliasFano.encode(values), len(values))
    assert (coded.values(0, len(values)) == values).all()
    for i in (0, 1, 4_095, 65_535, 65_536, 99_999, 149_999):
        assert coded[i] == values[i] and (coded.values(i // 2, i) == values[i // 2 : i]).all()


def test_archives_round_trip_at_any_split(spark):
    # The second page's text holds the gzip magic's letters; all pages are made up.
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "\x1f\x8b\x08 x"), (3, "http://b", "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "v", LONG)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = stored(warc.write_archives(table, fresh_folder(spark, "archives")), "archive-list")
    for split in (50, 1 << 20):
        rows = sorted(warc.read_archives(spark, files, split_bytes=split).collect())
        assert [(r.page_id, r.record_type, r.refers_to) for r in rows] == [
            (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "revisit", 4), (6, "response", None),
        ]
        for r, (_, _, html) in zip(rows, pages, strict=True):
            payload = (html or "").encode()
            assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.payload == (None if r.refers_to else payload)


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    random = np.random.default_rng(4)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two", "ONE  two", LONG]
    for _ in range(60):
        words = list(base)
        for at in random.integers(0, 60, random.integers(0, 4)):
            words[at] = f"x{random.integers(0, 3)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_dedup.shingle_set(t or "", 4).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_dedup.mark_near_copies(table, width=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert {r.doc_id for r in rows if r.kept} == set(group)


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 8)).round(2)
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = graph_ann.nearest(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=150).toPandas()
    hits = 0
    for query in range(0, 400, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:10]
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, score[own.vec_id]) and len(own) == 10
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.95 * 200
    assert graph_ann.nearest(table.limit(0), F.lit(True)).isEmpty()


def test_personal_data_rules(spark):
    # Addresses and numbers are made up.
    texts = [
        "a@b.com_x@c.de 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "é😀 4111 1111 1111 1111 4111-1111-1111-1112",
        "+1 (222) 333-4444 +12 345", "1 " * 9_000, "a" * 50_000, "", None,
    ]
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        figures = re.sub("[^0-9]", "", value)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(figures))]
        return {
            "email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
            "card": 16 <= len(figures) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 8 <= len(figures) <= 15,
        }[kind]

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_personal_data(table, pii.SpanJudge()).collect():
        want = [(k, m.start(), m.end()) for k, p in rules.items() for m in re.finditer(p, r.text or "") if holds(k, m[0])]
        assert [tuple(s) for s in r.base_spans] == want == [tuple(s) for s in r.spans]


def test_common_loose_forms_of_personal_data_are_found(spark):
    # Addresses and numbers are made up.
    def card(start):
        return next(n for n in (start + str(d) for d in range(10)) if sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0)

    rows, want = [], {}
    for i in range(600):
        strict = [f"ann.{i}@mail{i % 7}.example.com", f"10.{i % 256}.3.{i % 99}", card(f"41{i:03}1234567890"), f"+1 (843) 555-{1000 + i}"][i % 4]
        loose = [("email", f"bob{i} [at] host [dot] com"), ("phone", f"(843) 555-{2000 + i}"), ("card", card(f"37{i:03}123456789")), None][i // 4 % 4]
        plain = ["on 2024-03-15 we", "for 1, 2, 3, 4 of", f"no {card(f'52{i:03}1234567890')[:-1]}x", "about 1 234 567 890 of"][i // 16 % 4]
        text = f"so {strict} then {plain} came "
        if loose:
            want[i] = (loose[0], len(text), len(text) + len(loose[1]))
        rows.append((i, text + (loose[1] if loose else "") + " and more"))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(table, pii.fit_judge(table)).collect()
    added = {r.doc_id: [tuple(s) for s in r.spans if s not in r.base_spans] for r in found}
    assert added == {i: [want[i]] if i in want else [] for i in range(600)}


def test_toxicity_on_held_out_documents(spark):
    # Made-up syllables; "grobnik" with any ending stands for an insult.
    random = np.random.default_rng(3)
    parts = ["ta", "ri", "mo", "len", "su", "ka", "pe", "dor"]
    rows = []
    for i in range(600):
        words = ["".join(random.choice(parts, 3)) for _ in range(60)]
        if i % 4 == 0:
            for at in random.integers(0, 60, 4):
                words[at] = "grobnik" + random.choice(parts)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, LONG, 0)], table.schema)
    scored = toxicity.score(table.where("doc_id >= 400").union(odd), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.toxic for r in scored) >= 0.95 * len(scored)


def test_mix_meets_its_targets(spark):
    rows = [(i, "good calm text " * 5 if i % 5 else "poor noise junk " * 5, "good" if i % 5 else "poor") for i in range(200)]
    labelled = spark.createDataFrame(rows, "id long, text string, domain string")
    model = mixing.fit_domains(labelled, ["good", "poor"])
    table = labelled.select(F.col("id").alias("doc_id"), "text").union(spark.createDataFrame([(None, None)], "doc_id long, text string"))
    table = table.withColumn("n_tokens", F.size(F.split("text", " +")))
    found = mixing.mix_to_targets(table, model, [0.5, 0.5]).toPandas()
    totals = (np.stack(found.posteriors) * (found.rate * found.n_tokens).to_numpy()[:, None]).sum(axis=0)
    assert np.allclose(totals / totals.sum(), 0.5, atol=1e-3) and (found.rate >= 0).all() and len(found) == 201
    assert mixing.mix_to_targets(table.limit(0), model, [0.5, 0.5]).isEmpty()


def test_mix_without_documents_or_domains(spark):
    schema = "id long, text string, domain string"
    docs = spark.createDataFrame([(1, "calm text", 2), (2, None, 0), (2, "x " * 9_000, 9_000)], "doc_id long, text string, n_tokens long")
    for rows, chances in (([], [0.5, 0.5]), ([(1, "calm text", "good")], [1.0, 0.0]), ([(1, "x", "other")], [0.5, 0.5])):
        model = mixing.fit_domains(spark.createDataFrame(rows, schema), ["good", "poor"])
        found = mixing.mix_to_targets(docs, model, [0.5, 0.5]).collect()
        assert [r.posteriors for r in found] == [chances] * 3 and all(abs(r.rate - 1) < 1e-6 for r in found)
        assert mixing.mix_to_targets(docs.limit(0), model, [0.5, 0.5]).isEmpty()


def test_labelled_texts(spark, docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, None), (99, 1), (None, 1), (5, 0)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels, "toxic", 100).collect()
    assert sorted((r.doc_id, r.toxic) for r in found) == [(1, 1), (3, 0), (5, 0), (5, 0)]
    assert labelled_texts(docs, labels.limit(0), "toxic", 100).isEmpty()


def test_mix_targets_are_shares_of_tokens(spark, tokenizers_folder, tmp_path):
    from tokenizers import Tokenizer

    # Made up: words of the poor texts take many tokens each, and one text has no blanks at all.
    texts = {"good": "a calm and simple text about the sea ", "poor": "#~#=%& ^|^;;{ zxqj~~vk "}
    rows = [(i, texts["poor" if i % 4 == 0 else "good"] * (5 + i % 3), int(i % 4 > 0), 0) for i in range(200)] + [(200, "海と山" * 50, 1, 0), (201, "grobnik " * 9, 0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    counts = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text, *_ in rows}
    assert {r.doc_id: r.n_tokens for r in queries.mixing_rates(spark, str(tmp_path)).collect()} == counts

    kept = table.where("toxic = 0")
    model = mixing.fit_domains(queries.labelled_domains(kept.select("doc_id", "text"), table), ["good", "poor"])
    mixed = mixing.mix_to_targets(queries.with_token_counts(kept), model, [0.8, 0.2], least_rate=1.0).collect()
    tokens = {r.doc_id: r.rate * counts[r.doc_id] for r in mixed}
    poor = sum(n for i, n in tokens.items() if i % 4 == 0 and i < 200)
    assert abs(poor / sum(tokens.values()) - 0.2) < 0.01
