"""Estimate tumour purity from variant allele fractions (VAFs) using linear regression.

A clonal heterozygous mutation at a diploid locus has a VAF of half the purity. Subclonal mutations
have lower VAFs, so the upper quantiles of a run's VAF distribution are the most informative.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import has_usable_purity, is_pass
from oncoloom.functions.numbers import is_fraction
from oncoloom.models.split import is_training, role
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

_QUANTILES = [0.25, 0.5, 0.75, 0.9]
_QUANTILE_ACCURACY = 1000
_RIDGE_PENALTY = 1e-3


def estimate_purity(
    samples: DataFrame, variants: DataFrame, min_calls: int = 5
) -> DataFrame:
    """Return ``predicted_purity`` for every run with enough PASS calls.

    The train/test split is by sample. Runs with a missing or invalid recorded purity are
    unlabelled. Predictions are null if there are no training rows.
    """
    vaf_per_copy = F.expr("if(gt = '1/1', vaf / 2, vaf)")
    vaf_quantiles = (
        variants.filter(is_pass() & is_fraction("vaf"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_calls"),
            F.percentile_approx(vaf_per_copy, _QUANTILES, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter(F.col("n_calls") >= min_calls)
    )
    labels = samples.select(
        *RUN_KEY, "tumor_purity", role(has_usable_purity(), "sample_id")
    )
    runs = materialize(labels.join(vaf_quantiles, RUN_KEY))
    runs = runs.withColumn("features", array_to_vector(F.col("quantiles")))
    training = runs.filter(is_training())
    if training.isEmpty():
        return runs.selectExpr(*labels.columns, "double(NULL) AS predicted_purity")
    model = LinearRegression(labelCol="tumor_purity", regParam=_RIDGE_PENALTY).fit(
        training
    )
    return model.transform(runs).selectExpr(
        *labels.columns, "least(greatest(prediction, 0D), 1D) AS predicted_purity"
    )
