"""The corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import os
from array import array

import pytest

from salescast.llm import decontamination
from salescast.llm.decontamination import find_benchmark_text
from salescast.llm.language import UNKNOWN, identify_languages, learn_languages
from salescast.llm.near_duplicates import near_duplicates, simhash
from salescast.llm.personal_data import PersonalDataField, find_personal_data, mask_personal_data
from salescast.llm.pieces import MARK, PieceLattice, encode_pieces
from salescast.llm.quality_rules import judge_quality, log_ratios
from salescast.llm.substring_dedup import WINDOW, remove_repeated_passages
from salescast.llm.token_counts import count_tokens
from salescast.llm.url_filter import judge_urls

PASSAGE = " ".join(f"shared{i}" for i in range(20))
# Made up for the test: repeats, odd white space, nulls, rows without an id.
TEXTS = [
    (1, f"first {PASSAGE} one"), (2, f"second\t{PASSAGE}\n\ntwo"), (2, f"other {PASSAGE}"), (3, None), (4, ""),
    (5, " \n "), (6, "word " * 3000), (None, PASSAGE), (7, f"first {PASSAGE} one"), (8, "é日本語 <|endoftext|> ▁ x  y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages_match_brute_force(docs, empty):
    first: dict[tuple[str, ...], int] = {}
    for key, text in sorted((i, t or "") for i, t in TEXTS if i is not None):
        words = text.split()
        for at in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[at:at + WINDOW]), key)
    wanted = []
    for key, text in TEXTS:
        words = (text or "").split()
        drop = set()
        for at in range(len(words) - WINDOW + 1):
            if key is not None and first[tuple(words[at:at + WINDOW])] < key:
                drop |= set(range(at, at + WINDOW))
        wanted.append((key, len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop)))
    for found in (remove_repeated_passages(docs), remove_repeated_passages(docs, heavy_share=0)):  # then all buckets are split
        assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert remove_repeated_passages(empty).count() == 0


def test_near_duplicates_link_copies_and_empty_texts(docs, empty):
    rows = near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(TEXTS)
    assert groups[7] == 1 and groups[4] == groups[5] == 3
    assert all(r.fingerprint == "0" * 16 for r in rows if r.doc_id in (3, 4, 5))
    assert simhash(b"A b") == simhash(b"a  b")
    assert near_duplicates(empty).count() == 0


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    file = model_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    wanted = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert sorted(map(tuple, count_tokens(docs, file).collect()), key=str) == sorted(wanted, key=str)


def test_pieces_decode_to_the_text_and_come_best_first(docs):
    file = model_file("piece_bpe_32k.model")
    assert all(r.exact for r in encode_pieces(docs, file).collect())
    with open(file, "rb") as data:
        lattice = PieceLattice(data.read())
    ways = lattice.best(f"{MARK}tokens", 50)
    assert [s for s, _ in ways] == sorted((s for s, _ in ways), reverse=True)
    assert len({tuple(ids) for _, ids in ways}) == len(ways)
    assert ways[0] == lattice.best(f"{MARK}tokens", 1)[0]


def test_words_cut_together_are_cut_as_alone():
    with open(model_file("piece_bpe_32k.model"), "rb") as data:
        lattice = PieceLattice(data.read())
    # Made up for the test: odd characters, marks inside words, words without a known character.
    words = ["", MARK, f"a{MARK}b", "tokenization", "a\n\nb", "日本語", "\U0001f600x", "\x00", "e" * 150, "ÉONOIRE!!"]
    alone = [lattice.best(MARK + word, 1)[0] for word in words]
    assert lattice.best_of_each(words) == [(array("i", ids).tobytes(), score) for score, ids in alone]
    text = " ".join([*words, "long" * 100])
    (ids, _), nothing = lattice.encode([text, ""])
    assert lattice.decode(ids) == text.encode() and nothing == (b"", 0)
    best, second = lattice.n_best("two words", 2)
    assert best[0] >= second[0] and best[1] != second[1]


def test_documents_keep_their_next_best_pieces(docs):
    file = model_file("piece_bpe_32k.model")
    with open(file, "rb") as data:
        lattice = PieceLattice(data.read())
    # Made up for the test: equal ways, a word longer than those cut together.
    texts = ["two words", "a", "", "tokenization of  odd日本 words", "e" * 150 + " x", "ab" * 300, "the the the"]
    for n in (2, 5):
        for text, ways in zip(texts, lattice.n_best_of_each(texts, n)):
            assert [score for _, score in ways] == [score for score, _ in lattice.n_best(text, n)]
            assert len({ids for ids, _ in ways}) == len(ways)
            assert all(lattice.decode(ids) == text.encode() for ids, _ in ways)
    for r in encode_pieces(docs, file).collect():
        assert len(r.others) == (r.doc_id not in (3, 4, 5))  # without letters there is one way at most
        assert all(x.score <= r.score and x.piece_ids != r.piece_ids for x in r.others)


def test_benchmark_words_are_hit_inside_windows_only(docs, spark):
    items = spark.createDataFrame([(9, PASSAGE.upper()), (9, None), (10, "x y")], "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_text(docs, items).collect() if r.doc_id in (1, 3, 8)}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].longest) == (22, 20, ["9"], 20)
    assert (found[8].n_hit, found[8].item_ids) == (2, ["10"]) and not found[3].contaminated


def test_items_beyond_one_block_are_all_searched_for(docs, spark, monkeypatch):
    words = PASSAGE.split()
    parts = [" ".join(words[a:b]) for a, b in [(0, 14), (5, 20), (2, 16)]]
    items = spark.createDataFrame([*enumerate(parts), (9, "x y"), (None, "word"), (10, "two")], "item_id long, text string")
    whole = sorted(map(str, find_benchmark_text(docs, items).collect()))
    monkeypatch.setattr(decontamination, "MAX_ITEM_CHARS", 120)
    assert sorted(map(str, find_benchmark_text(docs, items).collect())) == whole


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = ["http://x.A.net/en/1", "http://a.net/", "http://a.net", "http://anet/en/", None, "net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("a.net/en/", "allow"), 1: ("net/", "block"), **{i: (None, "allow") for i in range(2, 6)}}


def test_personal_data_is_found_and_masked(spark):
    # Made up for the test; the card number is a well-known test number.
    text = "mail é.a@b.example or 10.0.0.1, 4111 1111 1111 1111, +1 (017) 555-7713; not 999.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    field = PersonalDataField([text])
    spans = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.base] for r in find_personal_data(docs, field).collect()}
    assert spans == {1: [("email", ".a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (017) 555-7713")], 2: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, field).collect()}
    assert "[ip]" in masked[1] and "4111" not in masked[1] and masked[2] is None


def test_rules_count_repeats_and_languages_need_letters(docs, spark):
    rows = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id = 1")).collect()}
    assert (rows[6].n_repeat_words, rows[6].base_failed) == (3000, True)
    assert (rows[3].n_words, rows[3].kept) == (0, False)
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(known)).collect()}
    assert found[3] == found[5] == UNKNOWN and found[1] in ("en", "de")


def test_every_trusted_document_counts(spark):
    many = spark.range(20_000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text")
    assert set(log_ratios(many, many.select("doc_id"))) == {0.0}
