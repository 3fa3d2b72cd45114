"""Customer clustering by category spend mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import safe_divide, total
from clientela.operators.joins import skew_join, with_group_totals
from clientela.operators.ranking import top_label
from clientela.sources.control import collect_distinct_values, literal_table
from clientela.sources.workspace import materialize


def cluster_by_category_mix(
    purchases: DataFrame,
    key_col: str,
    category_col: str,
    amount_col: str,
    clusters: int,
    seed: int = 0,
    max_categories: int = 2000,
    model_path: str | None = None,
) -> DataFrame:
    """Assign each key with positive spend to one of at most ``clusters`` clusters with a similar category mix.

    Each output row has the key, its ``spend``, ``top_category``, ``cluster``, ``cluster_size`` and
    ``cluster_interest``: the category where the cluster's mean spend share most exceeds the overall mean.
    k-means runs on the square roots of the shares (Hellinger distance), so customers with the same preferences
    cluster together regardless of total spend, and minor categories still contribute.

    Feature vectors are dense, so exceeding ``max_categories`` raises an error. If ``model_path`` (a new directory)
    is given, the ``model`` is saved there with a ``categories`` table that maps vector indices to categories.
    """
    spend = (
        purchases.dropna(subset=[category_col])
        .groupBy(key_col, category_col)
        .agg(total(amount_col).alias("spend"))
    )
    spend = materialize(spend.filter(F.col("spend") > 0))
    category_names = collect_distinct_values(spend, category_col, max_categories)
    if not category_names:
        raise ValueError(
            "nobody has positive spend in any category, so there is nothing to cluster"
        )
    categories = F.lit(category_names)

    by_category = F.map_from_entries(F.collect_list(F.struct(category_col, "spend")))
    customers = spend.groupBy(key_col).agg(
        *alias_columns(
            by_category=by_category,
            top_category=top_label(category_col, "spend"),
            spend=total("spend"),
        )
    )
    shares = F.transform(
        categories,
        lambda name: F.zeroifnull(safe_divide(F.col("by_category")[name], "spend")),
    )
    customers = materialize(customers.withColumn("shares", shares).drop("by_category"))
    customers = customers.withColumn(
        "features", array_to_vector(F.transform("shares", F.sqrt))
    )

    model = KMeans(k=clusters, seed=seed, predictionCol="cluster").fit(customers)
    if model_path:
        model.save(f"{model_path}/model")
        index_df = literal_table(
            purchases.sparkSession,
            enumerate(map(str, category_names)),
            "component int, category string",
        )
        index_df.coalesce(1).write.parquet(f"{model_path}/categories")
    assignments = model.transform(customers)
    enriched = skew_join(assignments, _describe(assignments, categories), ["cluster"])
    return enriched.select(
        key_col, "cluster", "cluster_interest", "cluster_size", "top_category", "spend"
    )


def _describe(assignments: DataFrame, categories: Column) -> DataFrame:
    exploded = assignments.select(
        "cluster",
        F.explode(F.map_from_arrays(categories, "shares")).alias("category", "share"),
    )
    sums = exploded.groupBy("cluster", "category").agg(
        *alias_columns(shares=F.sum("share"), size=F.count("*"))
    )
    with_baseline = with_group_totals(
        sums, ["category"], usual=F.sum("shares") / F.sum("size")
    )
    excess_share = F.col("shares") / F.col("size") - F.col("usual")
    summary_cols = alias_columns(
        cluster_interest=top_label("category", excess_share), cluster_size=F.max("size")
    )
    return with_baseline.groupBy("cluster").agg(*summary_cols)
