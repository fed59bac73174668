"""Product similarity based on catalogue text."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillwise.execution import run_concurrently
from tillwise.functions.numbers import quantize_score
from tillwise.operators.catalog import drop_unused_columns
from tillwise.operators.clustering.sparse_kmeans import sparse_kmeans
from tillwise.operators.similarity import sparse
from tillwise.operators.similarity.jaccard import jaccard_pairs
from tillwise.operators.text.tokenizers import Tokenizer
from tillwise.operators.text.vectorizer import (
    Vectorizer,
    validate_weighting,
    count_terms,
)
from tillwise.workspace import materialize

CANDIDATE_COLUMNS = ("product_id", "rank", "candidate_id", "score")
TOP_K = 10


@dataclass(frozen=True)
class CommonTermLimit:
    """Maximum document frequency: the lower of a fraction (``share``) and a count (``products``)."""

    share: float = 0.05
    products: int = 1_000

    def max_df(self, num_documents: int) -> int:
        return min(self.products, int(Fraction(str(self.share)) * num_documents))


@dataclass(frozen=True)
class ProductVectors:
    """Term vectors for a product catalogue, with similarity search methods."""

    counts: DataFrame
    vectorizer: Vectorizer

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        tokenizer: Tokenizer,
        weighting: str = "tf-idf",
        limit: CommonTermLimit | None = None,
    ) -> "ProductVectors":
        validate_weighting(weighting)
        term_counts = count_terms(drop_unused_columns(products), tokenizer)
        counts, num_documents = run_concurrently(
            products.sparkSession,
            lambda: materialize(term_counts, "counts", bulky=True),
            products.count,
        )
        vectorizer = Vectorizer.fit(
            counts, num_documents, weighting, limit and limit.max_df(num_documents)
        )
        return cls(counts, vectorizer)

    def vectors(self) -> DataFrame:
        return self.vectorizer.transform(self.counts)

    def candidates(
        self, k: int = TOP_K, *, exact: bool = True, fill: bool = True
    ) -> DataFrame:
        """Return each product's ``k`` nearest neighbours. ``fill`` pads with zero-score ones."""
        if k < 1:
            raise ValueError("k must be at least 1")
        neighbours = self._neighbours(self._shared_parts(), k, exact=exact, fill=fill)
        return neighbours.toDF(*CANDIDATE_COLUMNS)

    def candidates_for(self, query_vectors: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` catalogue candidates for products that are not in the catalogue."""
        vectors = query_vectors.selectExpr(
            "*", "true AS asks", "false AS offered"
        ).unionByName(
            self.vectors().selectExpr("*", "false AS asks", "true AS offered")
        )
        return self._neighbours(vectors, k, fill=True).toDF(*CANDIDATE_COLUMNS)

    def cosine_pairs(self, threshold: float) -> DataFrame:
        return _rename_id_to_product_id(
            sparse.find_similar_pairs(self._shared_parts(), threshold)
        )

    def jaccard_pairs(self, threshold: float) -> DataFrame:
        return _rename_id_to_product_id(jaccard_pairs(self.vectors(), threshold))

    def duplicate_groups(self, threshold: float) -> DataFrame:
        """Return each product's near-duplicate group id (its lowest product id) and group size."""
        members = materialize(
            sparse.find_similar_groups(self._shared_parts(), threshold), "members"
        )
        groups = members.groupBy("component").agg(
            F.min("id").alias("group_id"), count("*").alias("group_size")
        )
        return members.join(materialize(groups, "groups"), "component").select(
            col("id").alias("product_id"), "group_id", "group_size"
        )

    def suggest_labels(self, labels: DataFrame, k: int = TOP_K) -> DataFrame:
        """Predict null labels in ``(product_id, label)`` from the ``k`` nearest labelled products.

        Votes are weighted by similarity. ``confidence`` is the top label's fraction of the total.
        """
        labels = labels.toDF("id", "label")
        search_flags = labels.selectExpr(
            "id", "label IS NULL AS asks", "label IS NOT NULL AS offered"
        )
        neighbours = self._neighbours(self._shared_parts().join(search_flags, "id"), k)
        label_scores = (
            neighbours.join(labels.toDF("other_id", "label"), "other_id")
            .groupBy("id", "label")
            .agg(F.sum("score").alias("total"), count("*").alias("voters"))
        )
        top_label = F.min(
            struct((-quantize_score("total")).alias("lead"), "label", "total")
        )
        predictions = label_scores.groupBy("id").agg(
            top_label["label"].alias("suggestion"),
            (top_label["total"] / F.sum("total")).alias("confidence"),
            F.sum("voters").cast("int").alias("voters"),
        )
        unlabelled = labels.where("label IS NULL").select("id")
        suggestions = unlabelled.join(predictions, "id", "left").fillna(0, ["voters"])
        return _rename_id_to_product_id(suggestions)

    def themes(self, k: int = 10, seed: int = 0) -> DataFrame:
        """Cluster products by k-means on their term vectors, skipping products with no terms."""
        return _rename_id_to_product_id(
            sparse_kmeans(self.vectors().where("size(terms) > 0"), k, seed)
        )

    def _neighbours(self, vectors: DataFrame, k: int, **options) -> DataFrame:
        return sparse.find_sparse_neighbours(
            vectors, k, rarity=self.vectorizer.rarity(), **options
        )

    def _shared_parts(self) -> DataFrame:
        return sparse.drop_singleton_terms(self.vectors())


def _rename_id_to_product_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "product_id")
