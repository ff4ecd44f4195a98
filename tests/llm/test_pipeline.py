import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stockweave.llm.byte_bpe import ByteBpe, decode_documents
from stockweave.llm.frames import settle
from stockweave.llm.queries import MULTILINGUAL_RANKS, read_table
from stockweave.llm.vocabulary import resolve_tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
    }
)
ORIGINAL = generate_text(1, 200)
PASSAGE = generate_text(2, 60)
ITEM = generate_text(3, 30)
TEXTS = {
    1: ORIGINAL,
    2: ORIGINAL,
    3: replace_random_words(ORIGINAL, 0, 2),
    4: f"{generate_text(4, 90)}({PASSAGE})",
    5: f"{generate_text(5, 90)}[{PASSAGE}]",
    6: f"{generate_text(6, 90)} {ITEM}",
    7: "12345 ...",
    8: None,
    9: "",
    None: generate_text(7, 40),
}
EXPECTED_DOCUMENTS = [
    (None, TEXTS[None]),
    (1, ORIGINAL),
    (4, TEXTS[4]),
    (5, f"{generate_text(5, 90)}[]"),
]


def write_tables(data_dir, id_text_pairs):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa" if doc_id else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in id_text_pairs
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path, [*TEXTS.items(), (4, TEXTS[4])])


def test_each_stage_removes_expected_content(spark, folder):
    docs_df = add_conflicting_columns(
        read_table(spark, folder, "documents"), "score", "kept", "spans", "ids"
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, settle(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")])
    assert ids_by_stage == [
        [None, 1, 2, 3, 4, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 4, 5],
    ]
    assert collect_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in EXPECTED_DOCUMENTS
    ]


def test_tokens_decode_to_cleaned_corpus(spark, folder):
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, folder),
        ByteBpe(resolve_tokenizer_path(MULTILINGUAL_RANKS)),
    )
    expected = [(doc_id, text.encode(), True) for doc_id, text in EXPECTED_DOCUMENTS]
    assert collect_tuples(decoded_df, "doc_id", "decoded", "round_trip") == expected


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
