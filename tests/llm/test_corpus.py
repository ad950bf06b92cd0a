"""The corpus operators against plain versions on small made-up tables.

All texts, secrets and captures here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlog.llm import (
    bpe,
    exact_dedup,
    near_duplicates,
    packing,
    pieces,
    quality,
    revisits,
    secret_scan,
    sharding,
    token_files,
    vector_search,
)

DOCS = "doc_id bigint, text string, source string, row string, `key` int"
BASE = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies that differ in case, near copies, extra columns."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "Same text", "same TEXT", "same text ", "É", "é", BASE, BASE.upper()]
    texts += [BASE.replace(f"word{i} ", "other ") for i in range(20, 60, 3)]
    texts += ["one two three", "one two three", "x" * 9000, "ab " * 7000]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    rows = [(i, t, rng.choice(["a", "a", "b", None]), None, i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(ascii_lower(text), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.duplicate_report(docs).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    full = exact_dedup.drop_duplicates(docs, filter_words=1)  # a full filter changes nothing
    assert full.columns == docs.columns
    assert sorted(r.doc_id for r in full.collect()) == sorted(map(max, groups.values()))


def test_exact_copies_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, None)], "doc_id bigint, text string")
    got = exact_dedup.duplicate_report(rows).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True),
    ]
    assert exact_dedup.drop_duplicates(rows).count() == 2


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [4, 5, 9, 20, 26, 31, 32, 33, 60, 77, 150, 300] * 30:
        other = int(rng.integers(size, size * 5 // 4 + 1))
        both = next((n for n in range(1, size + 1) if 100 * n >= 80 * (size + other - n)), None)
        if both is None:
            continue
        features = rng.integers(0, 2**64, size=size + other - both, dtype=np.uint64)
        a, b = np.sort(features[:size]), np.sort(features[size - both :])
        common = np.sort(rng.choice(features, len(features) // 3, replace=False))
        assert near_duplicates.linked(a, b)
        assert set(near_duplicates.signatures(a, common)) & set(near_duplicates.signatures(b, common))


def test_similar_sets_share_one_of_their_fullest_parts():
    rng = np.random.default_rng(7)
    for size in [4, 5, 9, 20, 26, 31, 32, 33, 60, 77, 150, 300] * 30:
        other = int(rng.integers(size, size * 5 // 4 + 1))
        both = next((n for n in range(1, size + 1) if 100 * n >= 80 * (size + other - n)), None)
        if both is None:
            continue
        features = rng.integers(0, 2**64, size=size + other - both, dtype=np.uint64)
        a, b = (
            {c for _, contents, spare in near_duplicates.parts(np.sort(s)) for c in contents[: len(contents) - spare].tolist()}
            for s in (features[:size], features[size - both :])
        )
        assert a & b


def test_only_texts_that_may_link_are_counted(spark, monkeypatch):
    """Made-up texts: one pair of near copies among texts that share a short phrase."""
    counted = []
    shared_signatures = near_duplicates.shared_signatures

    def noted(texts):
        counted.extend(r.doc_id for r in texts.collect())
        return shared_signatures(texts)

    monkeypatch.setattr(near_duplicates, "shared_signatures", noted)
    texts = [" ".join(f"own{i}x{k}" for k in range(90)) + " one phrase that all texts share" for i in range(50)]
    rows = spark.createDataFrame([*enumerate(texts), (50, texts[7] + " and more")], "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(50)} | {50: 7}
    assert {7, 50} <= set(counted) and len(counted) < 10


def test_texts_compared_with_their_hub_are_not_compared_again(spark, monkeypatch):
    """Made-up texts: two that share most of their words but don't link."""
    families = []
    linked_within = near_duplicates.linked_within

    def noted(found, texts):
        families.append(found.count())
        return linked_within(found, texts)

    monkeypatch.setattr(near_duplicates, "linked_within", noted)
    both = [f"both{k}" for k in range(180)]
    texts = [" ".join(both + [f"own{i}x{k}" for k in range(30)]) for i in range(2)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(0, 0), (1, 1)]
    assert families == [0]


def test_phrases_that_few_texts_share_cause_no_comparison(spark, monkeypatch):
    compared = []
    verified = near_duplicates.verified

    def counted(pairs, texts):
        compared.append(pairs.count())
        return verified(pairs, texts)

    monkeypatch.setattr(near_duplicates, "verified", counted)
    phrases = [" ".join(f"p{i}w{k}" for k in range(7)) for i in range(61)]
    texts = [f"{phrases[i]} " + " ".join(f"own{i}x{k}" for k in range(8)) + f" {phrases[i + 1]}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i) for i in range(60)]
    assert compared == [0]


def test_secrets_match_regular_expressions():
    words = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = re.compile(rf"""({words}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    parts = ["password", "PassWd", "TOKEN", "api_key", " ", ":", "=", "'", "abc", "0123456789", "deadbeef"]
    parts += ["AKIA", "ZZZZZZZZZZZZ", "é", "\n", "xyz-_./+=", "ſecret", "a", "!"]
    rng, scanner = random.Random(1), secret_scan.scanner()
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert scanner.scan(text) == [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(want)]


def test_secrets_are_redacted(spark):
    rows = spark.createDataFrame([("é token=abcdefghijkl!",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(secret_scan.redact(F.col("text"))).collect()] == ["é [assign]!", None, ""]


def test_shards(docs, texts):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    got = sharding.shard_by_size(docs, F.col("doc_id"), size, 4).collect()
    assert sorted(r.record.doc_id for r in got) == sorted(texts)
    held, slots = Counter(), {}
    for r in got:
        held[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) <= max(max(r["size"] for r in got), 1.1 * sum(held.values()) / 4)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    parts = ["'s", "'", "!!", "don't", "ab", " ", "  ", "\n", "é", "😀", "<|endoftext|>", "12345", "a" * 30, "日本", "½,"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 300))) for _ in range(400)]


def test_encoding_equals_the_library(odd_texts):
    path = pieces.tokenizer_file("byte_bpe_50k.json")
    codec, library = bpe.TextCodec(path, leaf_chars=64), pieces.load_tokenizer(path)
    # Made-up texts with white space and separators of all kinds.
    spaced = ["a\x1eb c", "a b c d.\nE f\x0b g", "x\x85 y \x85z   k", "\u3000 \u3000b", "a.\n b.\n\nc", " ", "\tab a\rb "]
    texts = [*spaced, *(t for text in odd_texts for t in (text, text.replace(" ", ""), "ab" * len(text)))]
    for text, ids in zip(texts, codec.encode(pd.Series(texts)), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)


def test_encoded_rows(spark):
    rows = [(1, None), (2, ""), (None, "Twice."), (None, "Twice."), (3, "long words " * 2000)]  # made up
    path = pieces.tokenizer_file("byte_bpe_50k.json")
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = table.select("text", bpe.round_trip(F.col("text"), path).alias("coded")).select("text", "coded.*").collect()
    assert len(got) == len(rows)
    for text, n_tokens, ids_sha, text_sha in got:
        ids = pieces.load_tokenizer(path).encode(text or "", add_special_tokens=False).ids
        assert (n_tokens, ids_sha) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert text_sha == hashlib.sha256((text or "").encode()).hexdigest()
    assert table.limit(0).select(bpe.encode(F.col("text"), path)).count() == 0


def test_word_ids_equal_the_library(odd_texts):
    path = pieces.tokenizer_file("word_bpe_49k.json")
    texts = [*odd_texts, None, "", "A.B,c!! <|ENDOFTEXT|>", "\u00c9\u0301a \u0130I", "a\x1eB\tc"]  # made up
    for text, ids in zip(texts, token_files.encode_texts(pa.array(texts), path, 2), strict=True):
        want = pieces.load_tokenizer(path).encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == [*want, 2]


def test_token_files_round_trip(spark, docs, texts, scratch):
    tokenizer = pieces.tokenizer_file("word_bpe_49k.json")
    path = os.path.join(scratch, "token-files")
    token_files.write_token_files(docs, path, tokenizer, 2)
    library, start = pieces.load_tokenizer(tokenizer), 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        data = np.array(ids, "<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, zlib.crc32(got[i].ids)) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    some = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path, [3, 20, -5]).collect()}
    assert some == {i: got[i].ids for i in (3, 20)}


def test_token_files_of_odd_rows(spark, scratch):
    tokenizer = pieces.tokenizer_file("word_bpe_49k.json")
    rows = [(None, "a b"), (7, None), (7, None), (None, None), (-3, "c")]
    for name, table in (("odd", rows), ("empty", [])):
        path = os.path.join(scratch, f"token-files-{name}")
        token_files.write_token_files(spark.createDataFrame(table, "doc_id bigint, text string"), path, tokenizer, 2)
        got = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in got] == sorted((i for i, _ in table), key=lambda i: (i is not None, i or 0))
        assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, gap in [(1, 5), (3, 1), (200, 1), (1000, 900), (777, 3)]:
        values = np.cumsum(rng.integers(0, gap + 1, n))
        coded = token_files.EliasFano.of(values)
        assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(n)]


def test_vector_search(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(600)] + [(600 + i, [0.5] * 8) for i in range(60)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame([*rows, *odd, *rows[:60], rows[0]], "vec_id bigint, embedding array<float>")
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(found) == len(got)
    assert vector_search.top_k(table.limit(0), F.lit(True), 5).count() == 0
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    want = {}
    for q in range(0, len(rows), 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(len(rows)) if i != q)[:5]
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want


def test_packing_keeps_conflicts_apart(docs, texts):
    got = packing.pack(docs, F.col("source"), F.xxhash64("text"), capacity=500).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    bins, covered = {}, Counter()
    for r in got:
        bins.setdefault(r.bin_id, []).append(r)
        covered[r.doc_id] += r.end - r.start
        assert r.text == (texts[r.doc_id] or "")[r.start : r.end]
    assert {i: len(t or "") for i, t in texts.items()} == {i: covered[i] for i in texts}
    for held in bins.values():
        own = [sources[r.doc_id] for r in held if sources[r.doc_id]]
        assert len(own) == len(set(own)) and sum(r.end - r.start for r in held) <= 500


def test_packing_equals_a_plain_best_fit():
    rng = random.Random(8)
    rows = [(rng.randint(0, 60), rng.choice("aaab") if i % 5 else None, rng.choice([None, i, 1, 2])) for i in range(400)]
    rows.sort(key=lambda r: -r[0])
    bins = []  # room, sources, clusters
    for (_, start, end, number, _), (size, source, cluster) in zip(
        packing.place_all(*map(list, zip(*rows, strict=True)), 60), rows, strict=True
    ):
        fits = [
            room for room, sources, clusters in bins
            if room >= size and (source is None or source not in sources) and (cluster is None or cluster not in clusters)
        ]
        if number == len(bins):
            assert not fits
            bins.append([60, set(), set()])
        else:
            assert bins[number][0] == min(fits)
        assert (start, end) == (0, size)
        assert source is None or source not in bins[number][1]
        assert cluster is None or cluster not in bins[number][2]
        bins[number][0] -= size
        bins[number][1].add(source)
        bins[number][2].add(cluster)


def test_repeated_rows_are_packed_apart(spark):
    rows = [(7, "same text", "a"), (7, "same text", "a"), (None, None, None), (2**60 + 1, "x" * 40_000, "a")]
    got = packing.pack_texts(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len({r.bin_id for r in got if r.doc_id == 7}) == 2
    assert [r.text for r in got if r.doc_id is None] == [""]
    assert "".join(r.text for r in sorted(got, key=lambda r: r.start) if r.doc_id == 2**60 + 1) == "x" * 40_000


def test_tightest_compatible_bin():
    bins = packing.Bins(10, {0})
    assert [bins.place(*x) for x in [(7, 0, None), (6, 1, 0), (3, 0, None), (3, 2, 0), (4, 2, 0)]] == [0, 1, 1, 0, 2]


def test_label_model_finds_the_good_labeller():
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.8
    wrong = rng.random((5000, 3)) < [0.03, 0.1, 0.4]
    votes = Counter("".join("g" if v else "b" for v in row) for row in truth[:, None] ^ wrong)
    _, accuracy = quality.label_model(list(votes), np.array(list(votes.values()), float))
    assert accuracy[0] > accuracy[1] > accuracy[2]


def test_quality_learns_from_every_text(spark):
    """5,000 made-up texts, of which the scorer's own sums must hold each one."""
    rng = random.Random(5)
    good = [" ".join(rng.choices(["calm", "river", "stone", "light"], k=9)) + "." for _ in range(4000)]
    bad = [" ".join(rng.choices(["BUY", "NOW", "$$$", "|"], k=9)) for _ in range(1000)]
    measured = [quality.measures(t) for t in good + bad]
    rows = np.stack([quality.features(t, m) for t, m in zip(good + bad, measured, strict=True)])
    patterns = np.array([quality.votes(m) for m in measured])
    seen = sorted(set(patterns.tolist()))
    counts = np.array([(patterns == p).sum() for p in seen], float)
    sums = np.stack([rows[patterns == p].sum(axis=0) for p in seen])
    expected = quality.train(quality.label_model(seen, counts)[0], counts, sums, rows.T @ rows)
    table = spark.createDataFrame([(t,) for t in good + bad], "text string")
    for parts in (1, 7):
        assert np.allclose(quality.fit(table.repartition(parts)), expected, rtol=1e-4, atol=1e-4)
    kept = [1 / (1 + np.exp(-(r @ expected[:-1] + expected[-1]))) >= quality.LEAST_SCORE for r in rows]
    assert kept == [True] * 4000 + [False] * 1000


def test_quality_on_held_out_labels(spark, sf01):
    found = quality.classify_documents(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    right = found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.93


def test_revisits(spark):
    at = lambda hour: datetime(2026, 1, 1, hour)
    rows = [
        (1, "http://A.example:80/#x", at(1), 200, {"ETag": '"v1"', "Content-Type": "text/html", "Date": "1"}),
        (2, "http://a.example", at(2), 304, {"etag": 'W/"v1"', "Date": "2", "Content-Length": "0"}),
        (3, "http://a.example/", at(3), 304, {"ETag": '"v2"'}),
        (4, "http://a.example/", at(0), 304, None),
        (5, None, at(5), 304, {}),
        (6, "http://a.example/", at(4), 404, {}),
    ]
    table = spark.createDataFrame(
        rows * 2, "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>"
    )
    found = revisits.resolve(table).collect()
    assert len(found) == 4
    assert revisits.resolve(table.limit(0)).count() == 0
    got = {r.record_id: (r.response_id, r.validated_by, r.headers) for r in found}
    merged = {"content-type": "text/html", "etag": 'W/"v1"', "date": "2"}
    assert got == {
        2: (1, "etag", merged), 3: (None, "changed", None), 4: (None, "missing", None), 5: (None, "missing", None),
    }


@pytest.mark.parametrize(
    "run",
    [
        exact_dedup.duplicate_report, exact_dedup.drop_duplicates, near_duplicates.near_duplicate_groups,
        packing.pack_texts, lambda d: sharding.shard_by_size(d, F.col("doc_id"), F.lit(1), 3),
        lambda d: d.where(quality.score(F.col("text"), quality.fit(d)) > 0),
    ],
)
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
