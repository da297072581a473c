"""The cleaning pipeline from documents to pieces, on small made-up tables."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from salescast.llm.jobs import piece_model
from salescast.llm.pieces import PieceLattice

WORDS = {
    "en": "the house and garden where they walked with other people through every street of this old town".split(),
    "de": "das Haus und der Garten wo sie mit anderen Leuten durch jede Straße dieser alten Stadt gingen".split(),
}


def test_pipeline_drops_copies_and_benchmark_text_and_keeps_the_rest(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=60)), lang) for i in range(30) for lang in [("en", "de")[i % 2]]]
    item = " ".join(rng.choices(WORDS["en"], k=20))
    # Made up for the test: a copy, a document around a benchmark item, an address, a null.
    rows += [(100, rows[4][1], "en"), (101, f"{item} {rows[6][1][::-1]}", "en"),
             (102, " ".join(rng.choices(WORDS["en"], k=60)) + " a.person@mail.example", "en"), (103, None, None)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {*range(30), 102} - set(found) == set() and not {100, 101, 103} & set(found)
    with open(piece_model(), "rb") as data:
        lattice = PieceLattice(data.read())
    texts = {i: b"".join(lattice.raw[x] for x in r.piece_ids)[1:].decode() for i, r in found.items()}
    assert texts[3] == rows[3][1]
    assert "mail.example" not in texts[102] and texts[102].startswith(rows[32][1][:100])


def test_texts_in_an_unlabelled_language_go_and_short_ones_in_a_known_one_stay(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=60)), lang) for i in range(30) for lang in [("en", "de")[i % 2]]]
    # Made up for the test: documents without a label.
    rows += [(100, "Старый дом стоял на краю деревни, и каждый вечер люди собирались у ворот.", None),
             (101, "老房子在村子的边上,每天晚上人们聚在门口谈论天气和收成。", None),
             (102, "Stary dom stał na skraju wsi i każdego wieczoru ludzie zbierali się przy bramie.", None),
             (103, "The old house.", None), (104, "Der Garten dieser Stadt", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(30), 103, 104}
