"""Cluster tumours into molecular subtypes using k-means on frequently altered genes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.genes import get_altered_genes, get_most_frequent_genes
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize


def assign_subtypes(
    variants: DataFrame, n_genes: int = 50, n_subtypes: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a 1-based ``subtype`` to runs altered in any of the ``n_genes`` most frequent genes.

    Many runs share a profile, so the model is fitted on distinct profiles weighted by run count.
    """
    altered_genes = materialize(get_altered_genes(variants))
    rank = F.array_position(
        get_most_frequent_genes(altered_genes, n_genes), F.col("gene")
    ).cast("int")
    runs = materialize(
        altered_genes.select(*RUN_KEY, rank.alias("rank"))
        .filter("rank > 0")
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(F.collect_list("rank")).alias("profile"),
            F.count("*").alias("n_genes"),
        )
    )
    profiles = materialize(runs.groupBy("profile").count())
    if profiles.isEmpty():
        return runs.selectExpr(*RUN_KEY, "n_genes", "1 AS subtype")

    indicators = f"transform(sequence(1, {n_genes}), rank -> double(array_contains(profile, rank)))"
    features = array_to_vector(F.expr(indicators))
    # The default solver fails when there are fewer distinct profiles than subtypes.
    kmeans = KMeans(k=n_subtypes, weightCol="count", solver="row", seed=seed)
    model = kmeans.fit(profiles.withColumn("features", features))
    return model.transform(runs.withColumn("features", features)).selectExpr(
        *RUN_KEY, "n_genes", "prediction + 1 AS subtype"
    )
