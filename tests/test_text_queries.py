"""Check catalogue, text and similarity queries with no SQL equivalent against Python references."""

import itertools
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from tests.plain import text as plain
from tests.plain.catalog import parse_crawled_products
from tests.support import assert_same_rows, collect_rows, read_table_rows
from tillwise.operators.text.tokenizers import WordPiece
from tillwise.queries import catalog, similarity, similarity_sql, text


@pytest.fixture(scope="module")
def products(data_dir):
    return read_table_rows(data_dir, "products")


@pytest.fixture(scope="module")
def vocabularies(data_dir):
    tables = {
        name: read_table_rows(data_dir, f"{name}_vocab")
        for name in ("wordpiece", "bpe")
    }
    return {
        name: {row["token"]: row["token_id"] for row in rows}
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def tokenize(data_dir, vocabularies):
    ranks = {
        (row["lhs"], row["rhs"]): row["merge_rank"]
        for row in read_table_rows(data_dir, "bpe_merges")
    }
    return {
        "wordpiece": partial(plain.wordpiece_tokens, vocab=vocabularies["wordpiece"]),
        "bpe": partial(plain.bpe_tokens, vocab=vocabularies["bpe"], ranks=ranks),
    }


@pytest.fixture(scope="module")
def vectors(products, tokenize):
    return plain.tfidf(products, tokenize["wordpiece"])


def _train_reference_wordpiece(products):
    words = [
        word
        for line in plain.build_corpus(products)
        for word in plain.wordpiece_words(line)
    ]
    return plain.train(words, WordPiece.specials, "##")


def test_catalog_csv_scan(spark, data_dir):
    expected = parse_crawled_products(read_table_rows(data_dir, "product_files"))
    result = catalog.catalog_csv_scan(spark, data_dir)
    assert_same_rows(result, [tuple(row.values()) for row in expected])


def test_shuffle_rows(spark, data_dir, products):
    rows = sorted(collect_rows(catalog.shuffle_rows(spark, data_dir)))
    positions = np.array([row[1] for row in rows])
    assert sorted(positions) == list(range(len(products)))
    assert abs(np.corrcoef(positions, np.arange(len(positions)))[0, 1]) < 4 / np.sqrt(
        len(positions)
    )
    assert 0.35 < (np.diff(positions.argsort()) > 0).mean() < 0.65
    assert_same_rows(
        [(row[0], *row[2:]) for row in rows], [tuple(p.values())[:4] for p in products]
    )


def test_wordpiece_train(spark, data_dir, products):
    assert_same_rows(
        text.wordpiece_train(spark, data_dir),
        enumerate(_train_reference_wordpiece(products)),
    )


def test_bpe_train(spark, data_dir, products):
    words = [
        word for line in plain.build_corpus(products) for word in plain.bpe_words(line)
    ]
    tokens = plain.train(words, ["<unk>"], "")
    expected = [
        (token_id, token, *tokens[token]) for token_id, token in enumerate(tokens)
    ]
    assert_same_rows(text.bpe_train(spark, data_dir), expected)


def test_bpe_encode(spark, data_dir, products, tokenize, vocabularies):
    tokenized = {row["product_id"]: tokenize["bpe"](row["title"]) for row in products}
    expected = [
        (key, tokens, list(map(vocabularies["bpe"].get, tokens)))
        for key, tokens in tokenized.items()
    ]
    assert_same_rows(text.bpe_encode(spark, data_dir), expected)


def test_wordpiece_encode(spark, data_dir, products, tokenize):
    expected = [
        (row["product_id"], tokenize["wordpiece"](row["title"])) for row in products
    ]
    assert_same_rows(
        text.wordpiece_encode(spark, data_dir)["product_id", "tokens"], expected
    )


def test_recommender_selection(spark, data_dir, products, tokenize):
    category = {row["product_id"]: row["category3"] for row in products}
    rows = []
    baseline = None
    for name, weighting in itertools.product(tokenize, ("tf-idf", "count")):
        vectors = plain.tfidf(products, tokenize[name], use_idf=weighting == "tf-idf")
        pairs = {
            (a, b) for a, _, b, score in plain.brute_force_top_k(vectors) if score > 0
        }
        baseline = baseline or pairs
        matches = [
            category[a] == category[b]
            for a, b in pairs
            if None not in (category[a], category[b])
        ]
        metric_sets = (
            set().union(*vectors.values()),
            pairs,
            {b for _, b in pairs},
            pairs & baseline,
        )
        rows.append(
            (
                name,
                weighting,
                *map(len, metric_sets),
                len(matches),
                sum(matches),
                np.mean(matches),
            )
        )
    expected = [(*row, row is max(rows, key=lambda row: row[-2])) for row in rows]
    assert_same_rows(similarity.recommender_selection(spark, data_dir), expected)


def test_tokenizer_store(spark, data_dir, products, tokenize, vocabularies):
    counts = Counter(
        (name, vocabularies[name].get(token), token)
        for name, tokenize_fn in tokenize.items()
        for row in products
        for token in tokenize_fn(row["title"])
    )
    assert_same_rows(
        text.tokenizer_store(spark, data_dir), [(*key, n) for key, n in counts.items()]
    )


def test_tokenizer_coverage(spark, data_dir, products, tokenize):
    totals = defaultdict(lambda: np.zeros(4, dtype=int))
    for name, unk_token in (("wordpiece", "[UNK]"), ("bpe", "<unk>")):
        for row in products:
            tokens = tokenize[name](row["title"])
            counts = 1, len(tokens), tokens.count(unk_token), unk_token in tokens
            totals[name, row["category1"] or ""] += counts
    expected = [
        (*key, *sums.tolist(), sums[1] / sums[0]) for key, sums in totals.items()
    ]
    assert_same_rows(text.tokenizer_coverage(spark, data_dir), expected)


def test_recommend_with_bpe(spark, data_dir, products, tokenize):
    expected = plain.brute_force_top_k(plain.tfidf(products, tokenize["bpe"]))
    assert_same_rows(similarity.recommend_with_bpe(spark, data_dir), expected)


def test_recommend_from_csv(spark, data_dir):
    crawled = parse_crawled_products(read_table_rows(data_dir, "product_files"))
    tokenize_fn = partial(
        plain.wordpiece_tokens, vocab=_train_reference_wordpiece(crawled)
    )
    recommendations = {row["product_id"]: [None] * 10 for row in crawled}
    for product, rank, candidate, _ in plain.brute_force_top_k(
        plain.tfidf(crawled, tokenize_fn)
    ):
        recommendations[product][rank - 1] = candidate
    expected = [
        (product, *candidates) for product, candidates in recommendations.items()
    ]
    assert_same_rows(similarity.recommend_from_csv(spark, data_dir), expected)


def _assert_valid_rankings(rows, exact):
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact)
    assert len({(row[0], row[2]) for row in rows if row[0] != row[2]}) == len(rows)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row[0], -round(row[3], 9), row[2])
    )


def test_approx_similar_products(spark, data_dir, vectors):
    rows = collect_rows(similarity.approx_similar_products(spark, data_dir))
    exact = plain.brute_force_top_k(vectors)
    _assert_valid_rankings(rows, exact)
    assert_same_rows(
        rows, [(*row[:3], plain.dot(vectors[row[0]], vectors[row[2]])) for row in rows]
    )
    assert sum(row[3] for row in rows) >= 0.97 * sum(row[3] for row in exact)
    top_scores = {row[0]: row[3] for row in rows if row[1] == 1}
    strong_matches = [row for row in exact if row[1] == 1 and row[3] >= 0.5]
    assert (
        np.mean([abs(top_scores[row[0]] - row[3]) < 1e-6 for row in strong_matches])
        >= 0.97
    )


def test_approx_dense_topk(spark, data_dir, duck):
    rows = collect_rows(similarity.approx_dense_topk(spark, data_dir))
    exact = sorted(duck.execute(similarity_sql.NEAREST_EMBEDDINGS).fetchall())
    _assert_valid_rankings(rows, exact)
    kth_scores = {row[0]: row[3] for row in exact}
    assert np.mean([row[3] >= kth_scores[row[0]] - 1e-6 for row in rows]) >= 0.78


def test_approx_jaccard_pairs(spark, data_dir, duck):
    rows = collect_rows(similarity.approx_jaccard_pairs(spark, data_dir))
    exact = {
        row[:2]: row[3] for row in duck.execute(similarity_sql.JACCARD_PAIRS).fetchall()
    }
    found_pairs = {row[:2] for row in rows}
    assert_same_rows(rows, [(*pair, exact[pair]) for pair in found_pairs])
    assert len(found_pairs) >= 0.95 * len(exact)
    assert found_pairs >= {pair for pair, score in exact.items() if score == 1}


def test_product_text_clusters(spark, data_dir, products, vectors):
    ids, labels, distances = zip(
        *sorted(collect_rows(similarity.product_text_clusters(spark, data_dir)))
    )
    assert list(ids) == sorted(product for product, vector in vectors.items() if vector)
    assert list(dict.fromkeys(labels)) == list(range(10))

    def squared_distances(groups):
        sizes = Counter(groups)
        means = defaultdict(Counter)
        for product, group in zip(ids, groups):
            means[group].update(
                {term: w / sizes[group] for term, w in vectors[product].items()}
            )
        norms = {group: plain.dot(mean, mean) for group, mean in means.items()}
        return [
            {g: 1 + norms[g] - 2 * plain.dot(vectors[p], means[g]) for g in sizes}
            for p in ids
        ]

    def inertia(groups):
        return sum(row[group] for row, group in zip(squared_distances(groups), groups))

    sq_dists = squared_distances(labels)
    assigned_sq_dists = [row[label] for row, label in zip(sq_dists, labels)]
    assert np.square(distances) == pytest.approx(assigned_sq_dists, abs=1e-9)
    assert (
        np.mean(
            [
                d <= min(row.values()) + 1e-9
                for row, d in zip(sq_dists, assigned_sq_dists)
            ]
        )
        >= 0.95
    )

    category = {row["product_id"]: row["category1"] for row in products}
    top_categories = dict(Counter(filter(None, category.values())).most_common(9))
    category_labels = [
        category[product] if category[product] in top_categories else None
        for product in ids
    ]
    total_inertia = inertia([0] * len(ids))
    assert total_inertia - inertia(labels) >= 0.95 * (
        total_inertia - inertia(category_labels)
    )
