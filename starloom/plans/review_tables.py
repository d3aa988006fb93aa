"""Wide, list-valued product reviews as keyed tables without repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.operators.merge import last_per_key
from starloom.session import scratch_path, table_location
from starloom.sinks.tables import replace_table

#: Names of the product attributes in the wide table and on their own.
PRODUCT = {
    "product_title": "title",
    "product_sales_rank": "sales_rank",
    "product_group": "product_group",
    "product_category": "category",
    "product_subcategory": "subcategory",
}


def split_reviews(reviews: DataFrame, out: str) -> dict[str, DataFrame]:
    """Store ``reviews``, ``products`` and ``similar_products`` below ``out``.

    Repeated reviews count once. All attributes of a product come from the
    one row of its latest review; so does the list of similar products, which
    becomes one row for each product on it.
    """
    own = [c for c in reviews.columns if c not in PRODUCT and c != "similar_product_ids"]
    single = replace_table(reviews.select(own).dropDuplicates(["review_id"]), "reviews", f"{out}/reviews")
    latest = last_per_key(
        reviews.select("product_id", "review_date", "review_id", *PRODUCT, "similar_product_ids"), ["product_id"], ["review_date", "review_id"]
    )
    similar = F.array_distinct(F.filter(F.coalesce("similar_product_ids", F.array().cast("array<bigint>")), lambda i: i.isNotNull()))
    counts = single.groupBy("product_id").agg(F.count("*").alias("review_count"))
    products = latest.join(counts, "product_id").select(
        "product_id", *[F.col(wide).alias(name) for wide, name in PRODUCT.items()],
        "review_count", F.size(similar).cast("long").alias("similar_count"), similar.alias("_similar"),
    )
    # Both tables come from one stored result, so that their counts agree.
    aside = scratch_path(reviews.sparkSession, "products")
    products.write.parquet(aside)
    listed = reviews.sparkSession.read.parquet(aside)
    return {
        "reviews": single,
        "products": replace_table(listed.drop("_similar"), "products", f"{out}/products"),
        "similar_products": replace_table(
            listed.select("product_id", F.explode("_similar").alias("similar_product_id")), "similar_products", f"{out}/similar_products"
        ),
    }


def reviews_normal_forms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the review export into three tables; returns the products."""
    out = out or table_location(spark, "review_tables")
    return split_reviews(read_table(spark, root, "product_reviews"), out)["products"]


REVIEWS_NORMAL_FORMS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM product_reviews),
n AS (SELECT product_id, COUNT(*) AS review_count FROM r GROUP BY 1),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY review_date DESC, review_id DESC) = 1)
SELECT product_id, product_title AS title, product_sales_rank AS sales_rank, product_group,
       product_category AS category, product_subcategory AS subcategory, review_count,
       COALESCE(len(list_distinct(similar_product_ids)), 0) AS similar_count
FROM l JOIN n USING (product_id)
"""
