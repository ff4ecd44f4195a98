import random
import re
from itertools import pairwise

import pytest

from stockweave.llm.license_templates import PHRASES, TEMPLATES
from stockweave.llm.licenses import scan_licenses
from stockweave.llm.queries import license_labels
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    to_ascii_lowercase,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

NON_WORD_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def words_in(text):
    return re.findall(f"[^{NON_WORD_CHARS}]+", to_ascii_lowercase(text))


def brute_force_license_matches(text, templates, phrases, threshold):
    """Match every text block against every template, and every word position against every phrase."""
    words, notices = [], []
    for block in map(
        words_in, re.split(f"\n[{NON_WORD_CHARS}]*\n", to_ascii_lowercase(text))
    ):
        block_bigrams = set(pairwise(block))
        for label, template in (
            (label, template) for label in templates for template in templates[label]
        ):
            template_bigrams = set(pairwise(words_in(template)))
            if (
                containment := len(template_bigrams & block_bigrams)
                / len(template_bigrams)
            ) >= threshold:
                span = {"first_word": len(words), "n_words": len(block)}
                notices.append({"label": label, **span, "containment": containment})
        words += block
    mentions = [
        {"label": label, "word": start}
        for start in range(len(words))
        for phrase, label in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {"n_words": len(words), "mentions": mentions, "notices": notices}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)

    def make_random_text(size, separators):
        return "".join(
            rng.choice("aaabbcCdé") + rng.choice(separators) for _ in range(size)
        )

    templates = {
        f"t{size}": [make_random_text(size, " ") for _ in range(3)]
        for size in range(2, 26, 3)
    }
    phrases = {"a b": "first", "a a a": "second", "é": "third"}
    separators = [" "] * 40 + ["\n", ", ", "\n\n", "\r\n *\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(0, 70), separators) for _ in range(200)),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "n_words", "notices")
    scanned_df = scan_licenses(docs_df, templates, phrases, threshold)
    actual = index_by_id(scanned_df.select("doc_id", "n_words", "mentions", "notices"))
    assert actual == dict(
        enumerate(
            brute_force_license_matches(text, templates, phrases, threshold)
            for text in texts
        )
    )


def test_detects_reworded_and_wrapped_notices_at_any_position(spark):
    texts = [
        "/* Redistribution and use in source and binary forms, with or without\n"
        " * changes, are permitted provided that the following conditions\n * are met: */",
        f"{generate_text(1, 300_000)} Licensed under CC BY-NC 4.0.",
        "You need a license under the law, and all are reserved.",
    ]
    scanned_df = scan_licenses(documents(spark, texts, ids=[None, 1, 1]))
    assert collect_tuples(scanned_df, "doc_id", "notices.label") == [
        (None, ["bsd"]),
        (1, []),
        (1, ["cc-by-nc"]),
    ]


def test_no_documents_and_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    scanned_df = scan_licenses(
        documents(spark, ["MIT License"]), templates={}, phrases={}
    )
    assert collect_tuples(scanned_df, "n_words", "mentions", "notices") == [(2, [], [])]


def test_query_matches_brute_force(spark, sample_dir):
    expected = {}
    for row in read_rows(sample_dir):
        n_words, mentions, notices = brute_force_license_matches(
            row["text"], TEMPLATES, PHRASES, 0.8
        ).values()
        expected[row["doc_id"]] = {
            "n_words": n_words,
            "n_base": len(mentions),
            "first_word": mentions[0]["word"] if mentions else None,
            "last_word": mentions[-1]["word"] if mentions else None,
            "base_labels": ",".join(sorted({mention["label"] for mention in mentions})),
            "labels": ",".join(
                sorted({match["label"] for match in mentions + notices})
            ),
            "score": max((notice["containment"] for notice in notices), default=0),
        }
    assert index_by_id(license_labels(spark, sample_dir)) == expected
