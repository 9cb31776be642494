"""Operators over small made-up documents, against brute force and with odd rows."""

from __future__ import annotations

import itertools
import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F
from starmart.llm import bitmap, decontaminate, language_id, license_scan, links, packing, quality, set_join, spot_signatures, token_lengths, url_filter

WORDS = "river stone paper light garden window silver morning station bridge copper letter winter summer engine".split()
SCHEMA = "doc_id long, text string, id string, n_words int, component_id string"


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, one-word, repeated, near and long texts."""
    base = _text(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    far = [w if k % 9 else "other" for k, w in enumerate(base)]
    texts = [None, "", " \n ", "word", "word", " ".join(base), " ".join(base), " ".join(near), " ".join(far), _text(2, 40), _text(3, 20_000)]
    return dict(enumerate(texts, start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names operators also use."""
    return spark.createDataFrame([(k, t, "x", None, "y") for k, t in texts.items()], SCHEMA)


def _components(texts, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, texts, size, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(docs, size, percent).collect()}
    assert found == _components(texts, size, percent)


def test_index_entries_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (*range(1, 60), 150, 700, 3000):
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        changes = next(k for k in range(size, -1, -1) if 100 * (size - k) >= 90 * (size + k))
        other = np.unique(np.append(one[changes:], rng.integers(0, 2**63, changes).astype(np.uint64)))
        assert np.intersect1d(set_join.index_entries(one, 90), set_join.index_entries(other, 90)).size


def test_unlike_sets_seldom_share_index_entries():
    rng = np.random.default_rng(0)
    sizes = rng.integers(40, 400, 1000)
    entries = np.concatenate([set_join.index_entries(rng.integers(0, 1 << 63, size).astype(np.uint64), 80) for size in sizes])
    assert len(entries) - len(np.unique(entries)) < 10


def test_repeated_values_pass_the_filter(spark, monkeypatch):
    monkeypatch.setattr(bitmap, "_HELD", 100)
    values = np.random.default_rng(5).integers(-(1 << 63), 1 << 63, 3000)
    rows = [int(value) for value in [*values, *values[:200], *values[:50]]]
    bits = bitmap.bitmap_of_repeated(spark.createDataFrame([(value,) for value in rows], "key long").repartition(3), "key")
    held = bitmap.may_hold(bits, values.view(np.uint64))
    assert held[:200].all() and held[200:].sum() < 10


def test_components_of_chains_and_stars(spark, monkeypatch):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    frame = spark.createDataFrame(edges, "a long, b long")
    expected = {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in range(100, 130)}}
    for few in (links.FEW_EDGES, 5):  # in one task, and by contraction
        monkeypatch.setattr(links, "FEW_EDGES", few)
        assert {r.id: r.component for r in links.components(frame).collect()} == expected


def test_index_entries_are_made_and_sorted_out_in_one_step(spark, docs, monkeypatch):
    seen, components = [], links.components
    monkeypatch.setattr(links, "components", lambda edges: seen.append(edges) or components(edges))
    set_join.similar_documents(docs)
    # Entries are read twice: to name the families, and to join them.
    assert seen[0]._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_families_are_checked_in_blocks(spark):
    family = spark.range(50).select("id", F.lit(0).cast("long").alias("component"))
    records = spark.range(50).select("id", (F.col("id") % 5).alias("kind"))
    same = lambda table: links.connected(table["kind"].to_numpy()[:, None] == table["kind"].to_numpy()[None, :])
    found = {r.id: r.component for r in links.checked_links(family, records, same, block=7).collect()}
    assert found == {k: k % 5 for k in range(50)}


def test_filter_of_repeated_values_grows_with_the_data(spark):
    values = np.arange(1 << 21, dtype=np.int64) * 8  # every value occurs twice
    frame = spark.range(1 << 22).selectExpr("(id % 2097152) * 8 AS key")
    bits = bitmap.bitmap_of_repeated(frame, "key", bits=bitmap.bits_for(1 << 25))
    assert len(bits) * 64 == 1 << 25 and bitmap.may_hold(bits, values.view(np.uint64)).all()
    assert not bitmap.may_hold(bits, (values + (1 << 24)).view(np.uint64)[: 1 << 10]).any()


def test_every_shared_window_is_found(spark, docs, texts):
    base = texts[10].split()
    items = {"a": " ".join(base[20:35]), "b": "changed", "c": None, "d": "", "e": " ".join(base[50:59]) + " nowhere", "f": _text(2, 40).upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    for key, text in texts.items():
        words, hit, names = (text or "").split(), set(), set()
        for name, item in items.items():
            parts = (item or "").lower().split()
            size = min(10, len(parts))
            for i, j in itertools.product(range(len(parts) - size + 1 if size else 0), range(len(words) - size + 1)):
                if parts[i : i + size] == words[j : j + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
        assert found[key] == (len(words), len(hit), sorted(names)), key


@pytest.fixture(scope="module")
def vocabulary() -> str:
    """A byte-level vocabulary without merges but "th", made up for the test."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    tokens = [chr(b) for b in plain] + [chr(0x100 + k) for k in range(256 - len(plain))] + ["th"]
    return json.dumps({"added_tokens": [], "model": {"vocab": {t: k for k, t in enumerate(tokens)}}})


def test_packed_pieces_hold_every_token_once(docs, texts, vocabulary):
    rows = packing.packed_documents(docs, vocabulary, capacity=64).collect()
    for key, text in texts.items():
        ids = [*packing.encode(vocabulary, text).tolist(), packing.SEPARATOR]
        at = 0
        for row in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + row.length])
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += row.length
        assert at == len(ids)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for row in own:
            assert row.offset == end
            end += row.length
        assert end <= 64


def test_added_tokens_in_a_text_keep_their_ids(vocabulary):
    vocab = json.loads(vocabulary)["model"]["vocab"]
    tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocab, [("t", "h")]))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|endoftext|>"])
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>the", "<|endoftext| >"):  # made up for the test
        assert packing.encode(tokenizer.to_str(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded():
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    for space in ("\n", " ", " \t\n"):
        text = "before" + space * (2_000_000 // len(space)) + "after"
        expected = tokenizers.Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
        assert packing.encode(packing.read_vocabulary(file), text).tolist() == expected


def test_token_totals_for_every_limit(docs, texts, vocabulary):
    lengths = [len(packing.encode(vocabulary, text)) for text in texts.values()]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs, vocabulary)).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.tokens_over == sum(n for n in lengths if n > r.context_limit)


def test_notices_with_and_without_errors(spark):
    rows = [(1, "Some CC-BY text. All rights reserved!"), (2, "the gemeral public lisense"), (3, None), (4, "license is rights")]
    found = {r.doc_id: [(n.label, n.word, n.errors) for n in r.notices] for r in license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("cc-by", 1, 0), ("reserved", 4, 0)], 2: [("gpl", 1, 2)], 3: [], 4: []}


def test_exact_notices_equal_a_search_at_every_word():
    rng = random.Random(3)
    for _ in range(200):
        words = rng.choices(["all", "rights", "reserved", "reservd", "cc", "by", "general", "public", "license"], k=rng.randrange(60))
        found = license_scan.notices_in(f" {' '.join(words)} ".encode(), license_scan.BASE)
        exact = {(one["phrase"], one["word"]) for one in found if not one["errors"]}
        assert exact == {(phrase, k) for phrase in license_scan.BASE for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()}


def test_many_wrong_notices_in_one_text_are_all_found():
    found = license_scan.notices_in(b" " + b"all rights reservd " * 20_000, license_scan.BASE)
    assert [one["word"] for one in found] == list(range(0, 60_000, 3))


def test_notice_that_lacks_letters_at_the_start_of_a_text():
    found = license_scan.notices_in(b" undrxtheapache license ", license_scan.NOTICES)
    assert [(one["label"], one["word"], one["errors"]) for one in found] == [("apache", 0, 3)]


def test_longest_rule_wins(spark):
    urls = [None, "no scheme", "http://A.example.org/es/1?x", "https://example.org/en/12#y", "http://x.org", "http://a.com/fr/3", "http://b.com/de/3"]
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert found[0] == found[1] == ("", "", None)
    assert found[2] == ("a.example.org", "/es/1", "example.org/es/")
    assert [found[k][2] for k in range(3, 7)] == ["example.org/en/1", None, "com/fr/", "com/de/"]


def test_fingerprints_are_chains_of_content_words(docs, texts, spark):
    found = {r.doc_id: r for r in spot_signatures.fingerprints(docs).collect()}
    assert found[10].fingerprint == found[11].fingerprint != found[13].fingerprint
    assert found[5].n_chars == 0 and len(found) == len(texts)
    pairs = [("the river of the stone bridge", "a river to be stone and bridge"), ("river stone bridge", "river stone garden")]
    both = spark.createDataFrame(pairs, "a string, b string")
    both = spot_signatures.with_signatures(spot_signatures.with_signatures(both, "a", "x"), "b", "y")
    assert [r[0] for r in both.select(spot_signatures.likeness(F.col("x"), F.col("y"))).collect()][0] == 1.0


@pytest.mark.parametrize("words", [WORDS, "река камень бумага свет сад окно серебро утро станция мост".split()])
def test_small_edits_change_few_chains_at_any_length(spark, words):
    rng = random.Random(1)
    rows = []
    for length in (300, 620, 3000):  # characters
        text = " ".join("".join(rng.sample("".join(words), 6)) for _ in range(length // 7 + 1))[:length]
        rows.append((text, text[: length * 95 // 100]))
    found = spot_signatures.with_signatures(spot_signatures.with_signatures(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    assert all(r[0] > 0.8 for r in found.select(spot_signatures.likeness(F.col("x"), F.col("y"))).collect())


def test_quality_and_language_learn_held_out_texts(spark):
    good, bad = (lambda k: _text(k, 60)), (lambda k: " | ".join(_text(k, 60).upper().split()) + " $$$")
    rows = [(k, good(k) if k % 2 else bad(k), k % 2, "en" if k % 2 else "xx") for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    model = quality.train_quality(frame, frame.where("doc_id < 300").select("doc_id", "label"))
    scored = frame.where("doc_id >= 300").select("label", quality.quality_score(model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in scored) > 95
    assert quality.train_quality(frame.limit(0), frame.select("doc_id", "label")).prior == 0.5
    german = spark.createDataFrame([(k, "über schöne grüße " + " ".join(random.Random(k).choices("straße schüler wörter mädchen größe".split(), k=30)), 0, "de") for k in range(400, 500)], frame.schema)
    models = language_id.train_languages(frame.where("lang = 'en'").union(german))
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "schöne wörter"), (4, "garden window")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identified_languages(odd, models, reject=False).collect()} == {1: "und", 2: "und", 3: "de", 4: "en"}


def test_quality_learns_from_every_labelled_text(spark):
    long = {label: [_text(k, 4000) for k in range(label, 40, 2)] for label in (0, 1)}
    rows = [(2 * k + label, text.upper() if label else text, label) for label, texts in long.items() for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert min(len(text) for _, text, _ in rows) > 20_000
    scores = frame.select("label", quality.quality_score(quality.train_quality(frame, frame.select("doc_id", "label"))).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scores)
    measured = spark.range(5000).selectExpr("cast(id % 2 AS int) AS label", "array(if(id < 4000, id % 2, 0.5), 1.0D) AS sizes").coalesce(2)
    assert quality._summed(measured, lambda sizes, good: np.append(sizes.sum(axis=0), good.sum())).tolist() == [2500, 5000, 2500]
