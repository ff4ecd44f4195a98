"""Detect short benchmark items inside long documents using only DataFrame functions.

Jaccard similarity is too low to detect a short item in a long text, so the search uses containment: the
fraction of an item's shingles found in a document. As in Zhu et al., "LSH Ensemble" (VLDB 2016), the
indexed sets (the items) are partitioned by size, and each partition's MinHash sketches are tuned to its
upper bound. An item's sketch is its k smallest shingle hashes. A document's sketch keeps every hash up
to a cutoff, so it grows with the document. The cutoff is the largest hash indexed in any partition whose
items the document is long enough to contain. Pairs whose sketches share enough hashes become candidates
and are then verified against the actual shingles.

A partition's k exceeds the number of shingles that can be missing from any of its items while still
meeting the threshold, so there are no false negatives.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stockweave.functions.conditions import prevent_inlining
from stockweave.llm.frames import (
    broadcast_if_small,
    identity,
    join_by_identity,
    prefilter_by_keys,
    settle,
)
from stockweave.sources.scratch import temporary_folder

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Extra sketch hashes beyond those allowed to be missing, so one common phrase doesn't create a candidate.
_SPARE_SAMPLES = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each document to every ``benchmark`` item (``item_id``, ``text``) that it contains.

    The result has the document's ``identity`` and ``doc_id``, the ``item_id``, and ``containment``,
    the exact fraction of the item's distinct shingles in the document, which is at least ``threshold``.
    Words are lower-cased runs of letters and digits. An item shorter than a shingle is treated as one
    shingle and matches where its words appear consecutively. Texts that are null or have no words never
    match, null ids are preserved, and duplicate rows in either input count once.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold over 0 and at most 1"
        )
    texts = documents.select(identity().alias("identity"), "doc_id", "text")
    with temporary_folder(documents.sparkSession, "contamination") as temp_dir:
        items = settle(_shingle_benchmark_items(benchmark, shingle_words), temp_dir)
        index = settle(_build_sketch_index(items, threshold), temp_dir)
        candidates = settle(
            _candidates(_build_document_sketches(texts, index), index), temp_dir
        )
        return settle(_verify_candidates(texts, candidates, items, threshold))


def flag_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Add or replace ``n_items``, the maximum ``containment`` (0 if unmatched) and ``contaminated`` on each row."""
    summary = matches.groupBy("identity").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = join_by_identity(documents, broadcast_if_small(settle(summary)), "left")
    return flagged.fillna(0, ["n_items", "containment"]).withColumn(
        "contaminated", col("n_items") > 0
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, leaving other rows unchanged."""
    return join_by_identity(
        documents, broadcast_if_small(matches.select("identity")), "left_anti"
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _shingle_starts(width: Column) -> Column:
    """Return the 1-based shingle start positions in ``words``, or null if there are none."""
    return when(F.size("words") >= width, sequence(lit(1), F.size("words") - width + 1))


def _shingle(start: Column, width: Column) -> Column:
    return concat_ws(" ", F.slice("words", start, width))


def _shingles() -> Column:
    return transform(
        _shingle_starts(col("width")), lambda start: _shingle(start, col("width"))
    )


def _explode_shingles(tokenized: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words."""
    # Spark would compute the words once per shingle if they shared a projection with the explode.
    starts = tokenized.select(
        "*", explode(_shingle_starts(col("width"))).alias("start")
    )
    return starts.withColumn("shingle", _shingle(col("start"), col("width")))


def _needed(size: Column, threshold: float) -> Column:
    """Return the minimum overlap that meets the threshold. Rounding absorbs float error, keeping 0.8 * 15 at 12."""
    return greatest(ceil(F.round(size * threshold, 9)), lit(1))


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate and shingle the items, adding the surrogate key ``item`` as ``item_id`` may not be unique."""
    tokenized = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    tokenized = tokenized.withColumn(
        "width", least(F.size("words"), lit(shingle_words))
    )
    shingles = array_distinct(_shingles()).alias("shingles")
    return tokenized.select(
        monotonically_increasing_id().alias("item"), "item_id", "width", shingles
    )


def _build_sketch_index(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per sketch hash, with its item's minimum hash matches (``votes``) and shingle ``overlap``."""
    size = F.size("shingles")
    partition_bound = F.pow(lit(2), ceil(log2(size)))
    max_missing = partition_bound - _needed(partition_bound, threshold)
    sketch_size = least(size, max_missing + _SPARE_SAMPLES).cast("int")
    hashes = array_sort(transform("shingles", lambda shingle: xxhash64(shingle)))
    min_overlap = _needed(size, threshold)
    return items.select(
        "item",
        "width",
        partition_bound.alias("partition"),
        min_overlap.alias("overlap"),
        (sketch_size - (size - min_overlap)).alias("votes"),
        explode(F.slice(hashes, 1, sketch_size)).alias("hash"),
    )


def _build_document_sketches(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per ``hash`` in each document's sketch, with the document's shingle count as ``size``."""
    # Safe to collect: sizes double from one partition to the next, so there are a few dozen at most.
    partitions = (
        index.groupBy("width", "partition")
        .agg(F.min("overlap"), F.max("hash"))
        .collect()
    )
    cutoffs = defaultdict(list)
    for width, _, min_overlap, max_hash in partitions:
        cutoffs[width].append(
            when(F.size("words") - width + 1 >= min_overlap, max_hash)
        )
    null_cutoff = lit(None).cast("bigint")
    cutoff_structs = (
        struct(
            lit(width).alias("width"),
            array_max(array(null_cutoff, *width_cutoffs)).alias("cutoff"),
        )
        for width, width_cutoffs in (cutoffs or {1: []}).items()
    )
    tokenized = texts.select("identity", "doc_id", _words().alias("words"))
    return (
        _explode_shingles(tokenized.select("*", inline(array(*cutoff_structs))))
        .select(
            "identity",
            "doc_id",
            "cutoff",
            (F.size("words") - col("width") + 1).alias("size"),
            prevent_inlining(xxhash64("shingle")).alias("hash"),
        )
        .filter(col("hash") <= col("cutoff"))
    )


def _candidates(sketches: DataFrame, index: DataFrame) -> DataFrame:
    """Return the document-item pairs whose sketches share enough hashes."""
    hits = (
        prefilter_by_keys(sketches, index, "hash")
        .join(index, "hash")
        .filter(col("size") >= col("overlap"))
    )
    pair_keys = "identity", "doc_id", "item", "width"
    hit_counts = hits.groupBy(*pair_keys, "votes").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter(col("hits") >= col("votes")).select(*pair_keys)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidates that meet the containment threshold, comparing shingles as text."""
    pair_keys = "identity", "doc_id", "item", "item_id", "size"
    item_shingles = items.select(
        "item", "item_id", "shingles", F.size("shingles").alias("size")
    )
    exploded = candidates.join(item_shingles, "item").select(
        *pair_keys, explode("shingles").alias("shingle")
    )
    matched = exploded.join(
        _find_candidate_shingles(texts, candidates, items),
        ["identity", "shingle"],
        "left_semi",
    )
    verified = (
        matched.groupBy(*pair_keys)
        .count()
        .filter(col("count") >= _needed(col("size"), threshold))
    )
    containment = (col("count") / col("size")).alias("containment")
    return verified.select("identity", "doc_id", "item_id", containment)


def _find_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each ``shingle`` of a candidate document that also occurs in an item. May include false positives.

    Each text is shingled once per width rather than per item, so a document that contains an entire
    benchmark still takes linear time.
    """
    candidate_texts = prefilter_by_keys(texts, candidates, "identity").join(
        candidates.select("identity", "width").distinct(), "identity"
    )
    shingled = _explode_shingles(
        candidate_texts.select("identity", "width", _words().alias("words"))
    )
    shingles = shingled.select(
        "identity", prevent_inlining(col("shingle")).alias("shingle")
    )
    return prefilter_by_keys(
        shingles, items.select(explode("shingles").alias("shingle")), "shingle"
    )
