"""Set similarity joins using Jaccard similarity: intersection size divided by union size."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from tillwise.execution import estimate_task_count
from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_TOLERANCE
from tillwise.operators.similarity import sparse
from tillwise.operators.similarity.lists import Copies
from tillwise.operators.similarity.term_buckets import (
    TILE_ROWS,
    make_threshold_search,
    bucket_count,
    match_in_cells,
)
from tillwise.operators.tiles import union_probes_and_targets, with_tiles
from tillwise.tasks import make_arrow_udf
from tillwise.workspace import materialize

BAND_KEYS_PER_TASK = 1_000_000
_UNIFORM_WEIGHTS_SQL = (
    "array_repeat(1 / sqrt(greatest(size(terms), 1)), size(terms)) AS weights"
)


def jaccard_pairs(
    sets: DataFrame,
    threshold: float,
    limits: sparse.SearchLimits = sparse.SearchLimits(),
) -> DataFrame:
    """Find all sparse vector pairs with Jaccard similarity >= ``threshold``, ignoring weights."""
    sets = materialize(sets.select("id", "terms", "dfs"), "sets")
    vectors = sparse.drop_singleton_terms(sets.selectExpr("*", _UNIFORM_WEIGHTS_SQL))
    cosine_pairs = sparse.find_similar_pairs(
        vectors, _min_cosine_for_jaccard(threshold), limits
    )
    return _cosines_to_overlaps(cosine_pairs, sets, threshold)


def find_minhash_pairs(
    sets: DataFrame,
    threshold: float,
    num_bands: int = 64,
    hashes_per_band: int = 4,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Approximate :func:`jaccard_pairs` using MinHash locality-sensitive hashing (LSH).

    Accepts ``(id, terms)`` rows with terms of any type and needs no document frequencies. Only sets
    that share a band of MinHash values are compared (Broder, 1997). A pair with similarity s is
    found with probability 1 - (1 - s^hashes_per_band)^num_bands: by default 98% at 0.5 and over
    99.9% from 0.6. Candidate pairs are verified, so the returned scores are exact.
    """
    hashed_terms_sql = (
        "sort_array(array_distinct(transform(terms, term -> xxhash64(term)))) AS terms"
    )
    duplicates = Copies.collapse(
        sets.selectExpr("id", hashed_terms_sql), ["terms"], keep=1
    )
    salts = np.random.default_rng(seed).integers(
        1 << 63, size=(num_bands, hashes_per_band)
    )

    def compute_band_keys(terms: pa.Array) -> pa.Array:
        return blocks.from_matrix(_band_keys(terms, salts.astype(np.uint64)))

    num_tasks = max(
        estimate_task_count(duplicates.keyed),
        ceil(num_bands * duplicates.keyed.count() / BAND_KEYS_PER_TASK),
    )
    deduplicated = duplicates.kept.where("size(terms) > 0").repartition(num_tasks)
    keys = make_arrow_udf(compute_band_keys, "array<bigint>")("terms")
    banded = materialize(
        deduplicated.select("id", "terms", keys.alias("keys")), "bands"
    )
    cells = banded.selectExpr("id", "explode(keys) AS cell", "0 AS place").repartition(
        num_tasks, "cell"
    )
    # Most cells contain a single set and so produce no candidate pairs.
    shared_cells = materialize(
        cells.groupBy("cell").count().where("count > 1").select("cell"), "cells"
    )
    cells = materialize(cells.join(shared_cells, "cell", "left_semi"), "slots")
    slots = with_tiles(union_probes_and_targets(cells, cells), tile_rows, tile_rows)

    vectors = banded.selectExpr(
        "id",
        "terms",
        _UNIFORM_WEIGHTS_SQL,
        f"{_min_cosine_for_jaccard(threshold)!r}D bar",
    )
    num_buckets = bucket_count(
        banded, num_bands * (banded.agg(F.sum(size("terms"))).first()[0] or 0)
    )
    pair_search = make_threshold_search(
        lambda matches: matches.where(matches.left < matches.right)
    )
    matches = match_in_cells(vectors, slots, num_tasks, num_buckets, pair_search)
    pairs = matches.dropDuplicates(["id", "other_id"]).union(
        banded.selectExpr("id", "id", "1D")
    )
    return duplicates.share_pairs(_cosines_to_overlaps(pairs, banded, threshold))


def _min_cosine_for_jaccard(threshold: float) -> float:
    """Return the cosine lower bound, 2t / (1 + t), for sets with Jaccard similarity t."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return 2 * threshold / (1 + threshold) - SCORE_TOLERANCE


def _cosines_to_overlaps(
    cosine_pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Derive intersection sizes and Jaccard scores from cosines, then filter by ``threshold``."""
    sizes = sets.selectExpr("id", "bigint(size(terms)) AS size")
    return (
        cosine_pairs.join(sizes, "id")
        .join(sizes.toDF("other_id", "other_size"), "other_id")
        .withColumn(
            "shared_terms", expr("bigint(rint(score * sqrt(size * other_size)))")
        )
        .withColumn("score", expr("shared_terms / (size + other_size - shared_terms)"))
        .where(col("score") >= threshold)
        .select("id", "other_id", "shared_terms", "score")
    )


def _band_keys(sets: pa.Array, salts: np.ndarray) -> np.ndarray:
    """Compute one LSH key per set and band by hashing together the band's MinHash values."""
    lengths, terms = blocks.to_ragged(sets)
    hashes = terms.to_numpy().view(np.uint64)
    starts = blocks.lengths_to_offsets(lengths)
    keys = np.zeros((len(lengths), len(salts)), dtype=np.uint64)
    for band, band_salts in enumerate(salts):
        for salt in band_salts:
            min_hashes = np.minimum.reduceat(blocks.hash_uint64(hashes ^ salt), starts)
            keys[:, band] = blocks.hash_uint64(keys[:, band] ^ min_hashes)
    return keys.view(np.int64)
