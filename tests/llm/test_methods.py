"""The numerical parts of the corpus operators against plain computations on small inputs."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import context_coder, packing, pages, quality, simhash, suffix_dedup
from tidewatch.llm.tokens import TokenEncoder, tokenizer_path


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 8, 50, 300):
        data = rng.integers(0, 3, n).astype(np.uint8)
        text, order = data.tobytes(), suffix_dedup.suffix_array(data)
        assert list(order) == sorted(range(n), key=lambda i: text[i:])
        shared = suffix_dedup.common_prefixes(data, order)
        for i in range(1, n):
            assert shared[i] == len(os.path.commonprefix([text[order[i]:], text[order[i - 1]:]]))


def test_every_pair_within_the_radius_meets_in_a_table():
    rng = np.random.default_rng(1)
    for step in (1, 5):
        masks = simhash.covering_masks(3, step)
        for _ in range(500):
            changed = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(m % (1 << 64) & changed == 0 for m in masks)


def test_links_connect_what_is_near():
    links = simhash._linked(np.array([0, 7, 63, -1, -2]), 3)
    assert {frozenset((x["a"], x["b"])) for x in links} == {frozenset((0, 7)), frozenset((7, 63)), frozenset((-1, -2))}


@pytest.mark.parametrize("n", [0, 1, 257, 5000])
def test_coded_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 300, n), np.full(n, 299), rng.zipf(1.5, n) % 300):
        assert (context_coder.decode(context_coder.encode(ids, 300)) == ids).all()


def test_damaged_blocks_are_noticed():
    block = bytearray(context_coder.encode(np.arange(300), 300))
    block[-20] ^= 1  # deliberately corrupted for the test
    with pytest.raises(ValueError):
        context_coder.decode(bytes(block))


@pytest.mark.parametrize("name,spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_give_the_ids_of_the_whole_text(name, spaces):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read(), spaces)
    for text in ("a", "One two, three.\nFour  five", "\nx\n\ny z\n", "it's é, ß!? a.b", "a b\tc \td", " a ", "12, 3. <|endoftext|> x"):
        assert encoder.encode(text) == encoder.whole(text), text
    assert encoder.encode(None) == encoder.encode("") == b""


def test_texts_together_give_the_ids_of_each_alone():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read(), True)
    rng, parts = np.random.default_rng(3), [*"aZéß×÷ \n\t\r'.!1²_ªя中か😀", " ", "\u00a0", "\u3000", "\u2009", "\u0301", "\x1c", "'re", "word", " two", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 3000))]
    merged = []
    encoder.words.merged = lambda words, merge=encoder.words.merged: merged.extend(words) or merge(words)
    for text, ids in zip(texts[1:], encoder.encode_all(pa.array(texts)[1:]), strict=True):
        assert ids.tobytes() == encoder.whole(text), text
    assert len(merged) == len(set(merged)) > 0  # no word is encoded twice
    assert [len(ids) for ids in encoder.encode_all(pa.array([None, "word", None]))] == [0, 1, 0]


def test_coded_blocks_keep_their_format():
    ids = np.arange(70_000) ** 2 % 1009 % 300
    assert zlib.crc32(context_coder.encode(ids, 300)) == 1133885642


def test_packing_plans_use_every_piece_once():
    histogram = {10: 3, 6: 5, 5: 2, 4: 4, 1: 3}
    fillings = packing.plan(histogram, 10)
    used = {s: sum(f.count(s) * n for f, n in fillings) for s in histogram}
    assert used == histogram and all(sum(f) <= 10 for f, _ in fillings)
    assert sum(n for _, n in fillings) == -(-sum(s * n for s, n in histogram.items()) // 10)
    assert packing.plan({}) == []


def test_packing_takes_fillings_back_that_cost_a_sequence():
    histogram = {7: 1, 5: 2, 4: 5, 3: 1, 2: 1}
    fillings = packing.plan(histogram, 14)
    assert {s: sum(f.count(s) * n for f, n in fillings) for s in histogram} == histogram
    assert sum(n for _, n in fillings) == 3 and all(sum(f) <= 14 for f, _ in fillings)


def test_estimated_accuracies_separate_good_from_bad():
    patterns = [((1, 1, 1), 800), ((-1, -1, 1), 60), ((1, -1, -1), 50), ((0, 1, 1), 20)]
    share, right = quality.fit_accuracies(patterns)
    assert quality.posterior((1, 1, 1), share, right) > 0.9 > 0.5 > quality.posterior((-1, -1, 1), share, right)


def test_main_text_leaves_out_what_surrounds_it():
    model = pages.fit([])
    page = ('<body><div class="menu"><a>Home</a></div><div id="content"><h1>Big day</h1><p>It rained, and we &amp; they\n stayed.</p>'
            '<div class="ad-box">Buy socks</div><script>var a = "</p>";</script><p>Then it stopped, at last.</p></div>'
            '<div class="comments"><p>A comment, made up for this test.</p></div><footer>2020</footer></body>')
    assert pages.main_text(page, model) == "Big day It rained, and we & they stayed. Then it stopped, at last."
    assert pages.main_text(None, model) == pages.main_text("", model) == pages.main_text("<div><div>", model) == ""


@pytest.mark.parametrize("body", ["<p>Article", "Article", "<b>Article</b>", "<img src=x>Article", "</head><p>Article", "<body><p>Article"])
def test_a_head_ends_where_the_body_begins(body):
    head = "<html>\n<head>\n<meta charset=utf-8><title>T</title> <noscript><img src=y>off</noscript><noframes><p>old</noframes><style>p {}</style>\n"
    told = ", a long first paragraph of the story, with commas, and more."
    assert pages.main_text(head + body + told, pages.fit([])) == "Article" + told


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_ids_equal_those_of_the_whole_text(name, spaces):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read(), spaces)
    untouched = Tokenizer.from_file(tokenizer_path(name))
    parts = ["a", "B", "é", "ÿ", "ß", " ", " ", "\n", "'", "'s", "'ll", "1", "23", "_", "-", "!!", "İ", "ſ", "Σ", "́", "日",
             "\t", "\xa0", "×", "ª", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "the", "don't"]
    chosen = random.Random(3)
    for _ in range(20_000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 12)))
        assert encoder.encode(text) == np.array(untouched.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    assert encoder.encode(None) == encoder.encode("") == b""
