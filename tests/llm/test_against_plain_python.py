"""The corpus operators against slow versions of them in plain Python, and on odd tables."""

from __future__ import annotations

import random
import re
import string
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salescast.llm.decontamination import find_benchmark_text
from salescast.llm.language import UNKNOWN, identify_languages, learn_languages
from salescast.llm.near_duplicates import near_duplicates, simhash
from salescast.llm.personal_data import PersonalDataField, example, find_personal_data, learn_personal_data, pattern_spans
from salescast.llm.quality_model import learn_quality, score_quality
from salescast.llm.quality_rules import judge_quality
from salescast.llm.url_filter import judge_urls

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int, words: str, size: int) -> list[tuple[int, str]]:
    """Texts with many repeats and odd characters between the words."""
    rng = random.Random(seed)
    parts = words.split()
    return [(i, "".join(rng.choice(parts) + rng.choice([" ", " ", "\n", "\t ", "\u00a0", ". "]) for _ in range(rng.randrange(size))))
            for i in range(n)]


def test_quality_counts(spark):
    texts = made_up(1, 60, "a b é# $$ <x> one", 80) + [(60, None), (61, ""), (62, "a b\na b\n \n\na b")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for r in judge_quality(rows, rows.where("doc_id < 5")).collect():
        text = texts[r.doc_id][1] or ""
        words = SPACES.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if SPACES.search(x)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r.kept)


def test_benchmark_hits(spark):
    texts = made_up(2, 80, "x y z", 60) + [(80, None), (81, "Ünder_x Y")]
    items = made_up(3, 12, "x y", 24) + [(12, "y"), (13, None), (14, "ünder X")]
    rows, bench = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def words(text: str | None) -> list[str]:
        lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = [(str(i), w[k:k + 13]) for i, w in ((i, words(t)) for i, t in items) for k in range(max(1, len(w) - 12)) if w]
    for r in find_benchmark_text(rows, bench).collect():
        own, hit, found = words(texts[r.doc_id][1]), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
        assert {x for h in r.hits for x in range(h.start, h.start + h.size)} == hit


def test_one_word_many_times_takes_little_time(spark):
    rows = spark.createDataFrame([(1, "word " * 100_000)], "doc_id long, text string")
    item = spark.createDataFrame([(1, "word " * 100_000)], "item_id long, text string")
    found = find_benchmark_text(rows, item).first()
    assert (found.n_hit, found.longest, found.item_ids) == (100_000, 100_000, ["1"])


def test_near_duplicate_groups(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    texts = [rng.choices(words, k=150) for _ in range(60)]
    texts += [[*t[:k], "new", *t[k + 1:]] for t in texts for k in (3, 149)]
    rows = list(enumerate(map(" ".join, texts)))
    marks = [simhash(t.encode()) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:  # labels spread until nothing changes
        new = [min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3) for a in marks]
        if new == root:
            break
        root = new
    assert len(set(root)) < len(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_url_rules(spark):
    rng = random.Random(6)
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "block"), ("org", "/x/y/", "block")]
    urls = [rng.choice(["http", "", "x://"]) + rng.choice(["://", ":", "//"]) + rng.choice(["", "b.", "B.A.", "xa."]) + rng.choice(["a.net", "net", "c.org"])
            + "".join(rng.choices(["/", "en/", "x/", "y/", "y", "?q/", "#f"], k=rng.randrange(6))) for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        rest = urls[r.page_id].partition("://")[2]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_personal_data_patterns():
    rng = random.Random(8)
    # Made up for the test; two are well-known test card numbers.
    parts = ["a.b@c.example", "@", "x@y", ".", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (017) 555-7713",
             "+", "1", "-", " ", "é", "(", "0" * 30]
    patterns = [(0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                (2, r"[0-9]([\x20-]?[0-9])+"), (3, r"\+[0-9][\x20().0-9-]+[0-9]")]

    def valid(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        doubled = sum(sum(map(int, str(int(x) * (1 + i % 2)))) for i, x in enumerate(reversed(digits)))
        return [True, kind == 1 and all(int(x) <= 255 for x in found.split(".")), 13 <= len(digits) <= 19 and doubled % 10 == 0,
                9 <= len(digits) <= 15][kind]

    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pattern_spans(text) == [(k, *m.span()) for k, p in patterns for m in re.finditer(p, text) if valid(k, m[0])], text


def test_long_runs_of_zeros_and_pieces_of_one_number(spark):
    # Made up for the test: numbers that a part of is written apart.
    zeros = "0" * 5000 + ".0.0.0"
    rows = spark.createDataFrame([(1, zeros), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in find_personal_data(rows, learn_personal_data(rows)).collect()}
    assert found == {1: [("ip", 0, 5006)], 2: []}
    text = "call +1 (017) 555-7713 now"
    field = PersonalDataField([text] * 50)
    field.weights[:, 4] += 20  # sure of phones
    assert field.spans(["ring 555-7713 (017) today"])[1] == [[(3, 5, 18)]]
    shapes, kinds, links = example(text)
    assert kinds == [4, 4, 4] and len(shapes) == 39 and links == [0, 1, 0, 1, 2, 0]


def test_quality_is_learned_from_the_end_of_long_texts_too(spark):
    rng = random.Random(9)
    clean, junk = "the house and garden where they walked".split(), "$$ ## 00 buy!! %% >> <<".split()
    rows = [(i, " ".join(rng.choices(clean, k=5_000)) + " " + " ".join(rng.choices(junk if i % 2 else clean, k=1_000))) for i in range(60)]
    rows += [(100, " ".join(rng.choices(junk, k=300))), (101, " ".join(rng.choices(clean, k=300))), (102, None), (103, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("measures", F.lit("clash"))
    labels = spark.range(60).selectExpr("id AS doc_id", "cast(1 - id % 2 AS int) AS quality")
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert scores[100] < 0.5 < scores[101] and scores[102] == scores[103] == 0
    unlabelled = score_quality(docs, learn_quality(docs, labels.where("quality = 1")))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels.limit(0))).count() == 0


def test_languages_without_labels_or_letters(spark):
    rows = spark.createDataFrame([(1, "½ ² ①", "en"), (2, "the cat", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(rows, learn_languages(rows.where("lang IS NULL"))).collect()} == {UNKNOWN}
    known = learn_languages(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund", "de")] * 5, "text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in identify_languages(rows, known).collect()} == {1: UNKNOWN, 2: "en", 3: UNKNOWN}


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_of_an_empty_table(spark, labelled):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    rows = spark.createDataFrame([] if labelled else [(1, "no label", None, "web", 8)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
