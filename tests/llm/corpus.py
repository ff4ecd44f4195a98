"""Synthetic corpora and shared test helpers."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "1234 5678",
    "\x00\x00 zero \x00",
    "Ünïcödé  text with spaces   and　 more ▁ \u0085 x",
    "漢字かな交じり文、句読点。" * 30,
    "🙂 🙃🙂 it's THEY'LL  we've\n\nend  \n",
    "a  <|endoftext|> b<|endoftext|>c </s> <s>",
    "z" * 3000,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ré", "su", "tan", "vo", "zel", "pri", "dun"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark, texts, ids=None, partitions=3):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns(
        dict.fromkeys(("identity", "block", "node", "bucket", *names), lit("mine"))
    )


def index_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_ascii_lowercase(text):
    return (text or "").translate(_LOWER_ASCII)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", to_ascii_lowercase(text))


def reference_components(ids, edges):
    """Map each ID to the smallest ID in its connected component using union-find."""
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in ids}
