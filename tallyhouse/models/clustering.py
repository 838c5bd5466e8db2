"""Cluster geographies into peer groups using k-means on industry employment shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import is_industry_employment
from tallyhouse.functions.numbers import EPSILON
from tallyhouse.operators.facts import Facts
from tallyhouse.operators.periods import YEAR, in_year_ending
from tallyhouse.storage.scratch import materialize

NUM_CLUSTERS = 5
# Floating-point sums vary slightly with row order, so shares are rounded to keep them deterministic.
SHARE_DECIMALS = 12
MIXES_PER_TASK = 100_000
MAX_ITERATIONS = 100
MAX_STARTS = 20


def compute_industry_mixes(facts: Facts) -> DataFrame:
    """Return each geography's ``top_industry`` and ``mix`` over its last twelve months of positive values.

    A mix holds one share per catalogued industry, sorted by industry name. The publisher's classification
    bounds the number of industries and, together with the calendar, the rows shuffled per geography.
    """
    employment = facts.where(is_industry_employment())
    positive_value = F.when(F.col("value") > 0, F.col("value"))
    # Only a series' latest twelve values can fall within its geography's last twelve months.
    recency_window = Window.partitionBy(*facts.key).orderBy(
        positive_value.isNull(), F.desc("month_start")
    )
    levels = (
        employment.values()
        .withColumn("place", F.row_number().over(recency_window))
        .where((F.col("place") <= YEAR) & positive_value.isNotNull())
        .transform(employment.with_labels)
        .groupBy("geography", "industry", "month_start")
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "window_end", F.max("month_start").over(Window.partitionBy("geography"))
        )
        .where(in_year_ending("window_end"))
        .groupBy("geography", "industry")
        .agg(F.sum("value").alias("level"))
        .groupBy("geography")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("industry", "level"))).alias(
                "levels"
            ),
            F.sum("level").alias("total"),
            F.max("level").alias("largest"),
        )
    )
    industries = employment.catalog.agg(
        F.sort_array(F.collect_set("industry"))
    ).scalar()
    total = F.col("total")
    top_industries = F.map_filter(
        "levels", lambda _, level: (F.col("largest") - level) / total <= EPSILON
    )
    shares = F.transform(
        "industries",
        lambda industry: F.round(
            F.zeroifnull(F.col("levels")[industry]) / total, SHARE_DECIMALS
        ),
    )
    return levels.withColumn("industries", industries).select(
        "geography",
        F.array_min(F.map_keys(top_industries)).alias("top_industry"),
        shares.alias("mix"),
    )


def find_peer_groups(facts: Facts, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each geography's ``cluster`` and the Euclidean ``distance`` from its mix to the cluster centroid."""
    assignments = _assign_clusters(
        materialize(compute_industry_mixes(facts), "mixes"), num_clusters
    )
    centroids = (
        assignments.select("cluster", F.posexplode("mix"))
        .groupBy("cluster", "pos")
        .agg(F.avg("col").alias("share"))
        .groupBy("cluster")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "share")))["share"].alias(
                "mean"
            )
        )
    )
    squared_diffs = F.zip_with("mix", "mean", lambda share, mean: (share - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "geography", "top_industry", "cluster", distance.alias("distance")
    )


def _assign_clusters(mixes: DataFrame, num_clusters: int) -> DataFrame:
    """Assign a cluster ID to each mix, leaving no cluster empty.

    If there are at most ``num_clusters`` distinct mixes, each gets its own cluster.
    """
    row_count, distinct_count = mixes.agg(F.count("*"), F.count_distinct("mix")).first()
    if distinct_count <= num_clusters:
        distinct_mixes = mixes.agg(F.sort_array(F.collect_set("mix")).alias("mixes"))
        return mixes.join(
            distinct_mixes.select(F.posexplode("mixes").alias("cluster", "mix")), "mix"
        )

    # Seeded initialization samples rows by position, so partitioning and row order must be deterministic.
    sorted_mixes = mixes.repartition(
        1 + row_count // MIXES_PER_TASK, "geography"
    ).sortWithinPartitions("geography")
    features = {"features": array_to_vector("mix")}
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-7,
            predictionCol="cluster",
        )
        model = kmeans.fit(sorted_mixes.withColumns(features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(mixes.withColumns(features)).drop(*features)
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty in all {MAX_STARTS} starts"
    )
