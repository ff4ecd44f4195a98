import math
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stockweave.llm.arrays import Ragged
from stockweave.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from stockweave.llm.lattice import Lattice, PieceTrie
from stockweave.llm.queries import MULTILINGUAL_RANKS, language_predictions
from stockweave.llm.vocabulary import resolve_tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": ("the", "ing", "er", "on"),
    "bb": ("eth", "gin", "re", "no"),
    "cc": ("по", "ра", "ск", "ть"),
}
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"bbbb",
    b" a",
    b"aaab",
]


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "aa"), ("123", "dd"), ("unlabelled", None), *[rows[0]] * 200]
    train_df = add_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string"), "language", "place"
    )
    return fit_languages(
        train_df, resolve_tokenizer_path(MULTILINGUAL_RANKS), documents_per_language=8
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abab", b" ababaaab", b"bbbbbb", b"xaby", b"aa", b"bab"]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2))
    lattice = Lattice(PieceTrie(PIECES), Ragged.of_bytes(pa.array(words)))
    likelihoods = np.zeros((2, len(words)))
    expected_counts = np.zeros(len(PIECES))
    for word_index, word in enumerate(words):
        segmentations = list(iter_segmentations(word))
        probs = np.array(
            [
                np.exp(log_probs[:, segmentation].sum(axis=1))
                for segmentation in segmentations
            ]
        )
        likelihoods[:, word_index] = probs.sum(axis=0)
        for segmentation, prob in zip(segmentations, probs[:, 0]):
            np.add.at(
                expected_counts,
                segmentation,
                word_index * prob / likelihoods[0, word_index],
            )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        log_probs[0], np.arange(len(words))
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    lattice = Lattice(PieceTrie(PIECES), Ragged.of_bytes(pa.array([b"ab" * 2000])))
    assert (
        -math.inf
        < lattice.log_likelihoods(np.full((1, len(PIECES)), -20.0))[0, 0]
        < -20_000
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(40)]
    texts = [
        generate_text(1000 + seed, 6, SYLLABLES[lang])
        for seed, lang in enumerate(labels)
    ]
    # This document starts in one language but is mostly written in another.
    texts.append(
        f"{generate_text(1, 500, SYLLABLES['aa'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    )
    texts.append(generate_text(3, 200_000, SYLLABLES["aa"]).replace(" ", ""))
    predictions = collect_tuples(
        identify_languages(documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert predictions == list(enumerate([*labels, "bb", "aa"]))


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "lang_pred",
    )
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = filter_by_language_score(docs_df, model, min_score=0)
    assert collect_tuples(filtered_df, "text", "score") == sorted(
        (row.text, "mine") for row in predictions if row.score
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("aa"))
    model = fit_languages(empty_df, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    assert collect_tuples(
        identify_languages(documents(spark, ["text"]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_tuples(
        filter_by_language_score(documents(spark, ["text", "1", None]), model), "text"
    ) == [("text",)]
    assert identify_languages(empty_df, model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = index_by_id(language_predictions(spark, sample_dir))
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == labels.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert (
        fmean(
            predictions[doc_id]["lang_pred"] == labels[doc_id]
            for doc_id in held_out_ids
        )
        > 0.98
    )
