"""The corpus operators on small made-up rows: nulls, empty texts, repeated rows and extra columns included."""

import re

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import chat, decontaminate, language, packing, quality, secret_scan, simhash, suffix_dedup, token_files
from tidewatch.llm.tokens import tokenizer_path

PROSE = "The quick brown fox jumps over the lazy dog while seven small birds watch it from an old tree near the river. "
OTHER = "A long and quiet evening came to town, so people sat outside and told each other what they had seen that day. "
#: Credentials made up for the test.
KEY = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(0, PROSE * 2), (1, PROSE * 2), (2, OTHER + PROSE), (3, None), (4, ""), (5, OTHER + KEY), (5, OTHER + KEY), (None, OTHER), (6, "word " * 60)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, key long, spans string")


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_repeated_text_is_removed_once_seen(docs, shard, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", shard)
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().orderBy("doc_id").collect()
    seen, expected = set(), {}
    for r in rows:
        data = (r.text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        expected[r.doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    got = suffix_dedup.without_repeats(docs.where("doc_id is not null")).collect()
    assert len(got) == 8 and all(bytes(r.kept) == expected[r.doc_id] for r in got)


def test_near_duplicates_share_the_smallest_id(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert found[1] == found[0] == 0 and found[4] == found[3] == 3 and found[2] == 2
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 2, 3, 5, 6]


def test_quality_keeps_prose_and_drops_repetition(docs):
    kept = quality.good_documents(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {2, 5} <= ids and not {3, 4, 6} & ids


def test_benchmark_passages_contaminate(spark, docs):
    items = spark.createDataFrame([(1, PROSE), (2, "Quiet evening"), (3, None), (4, "not there")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    words = len(re.findall("[A-Za-z]+", PROSE))
    assert found[0] == (2 * words, 2 * words, ["1"]) and found[3] == (0, 0, [])
    assert found[2][1:] == (words + 2, ["1", "2"]) and found[6][1:] == (0, [])
    clean = decontaminate.clean_documents(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 6}


def test_secrets_are_found_and_masked(docs):
    masked = secret_scan.without_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert {r.text for r in masked.where("doc_id = 5").collect()} == {OTHER + "[secret]"}
    assert masked.where("doc_id = 2").first().text == OTHER + PROSE


def test_packed_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.piece == 0 for r in rows) == docs.count()


def test_token_files_keep_order_and_counts(docs):
    got = token_files.read_blocks(token_files.blocks(docs, tokenizer_path("byte_bpe_50k.json"))).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 0, 1, 2, 3, 4, 5, 5, 6]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:]))
    assert next(r for r in got if r.doc_id == 3).n_tokens == 1


def test_languages_are_told_apart_on_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = language.held_out(F.col("doc_id"))
    model = language.learn(docs.where(~held).select("doc_id", "text", "lang"))
    checked = language.identify(docs.where(held), model).join(docs, "doc_id").where("text rlike '[a-z]{3}'")
    assert checked.where("lang_pred = lang").count() >= 0.97 * checked.count()
    assert model.predict(None) == model.predict("12 34") == ("und", 0.0)


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (3, 2, "user", None), (4, 0, "user", "hello"), (5, 0, "user", "hello"), (5, 0, "user", "hello"), (None, 0, "user", "x")]
    numbered = chat.numbered_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    chosen = chat.maximal_conversations(numbered)
    assert {(r.conv_id, r.n_turns, r.n_snapshots) for r in chosen.collect()} == {(3, 3, 1), (4, 1, 2)}
    texts = {(r.conv_id, r.part): r.text for r in chat.rendered(numbered, chosen, 2).collect()}
    assert texts[3, 1] == "<|im_start|>user\n<|im_end|>\n" and texts[3, 0].count("<|im_start|>") == 2


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == quality.good_documents(none).count() == 0
    assert suffix_dedup.without_repeats(none).count() == packing.pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
