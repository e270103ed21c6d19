"""Train a decision tree to predict the variant callers' PASS status from read evidence.

Features are discretized into coarse bins first. A single aggregation then reduces the calls to one
weighted row per bin combination, so the tree's repeated passes do not rescan the calls.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.models.split import is_training, role
from oncoloom.operators.relational import alias_columns
from oncoloom.schema import CALL_KEY
from oncoloom.workspace import materialize

_TREE_DEPTH = 6
_MIN_LEAF_SHARE = 0.002
_DEFAULT_SCORE = 0.5


def _discretize(column: str, upper: float, scale_template: str) -> Column:
    """Return the bin index of a value clamped to ``0..upper``, or -1 for null and NaN."""
    clamped = f"least(greatest(double({column}), 0), {upper})"
    return F.expr(
        f"if({column} IS NULL OR isnan({column}), -1, floor({scale_template.format(clamped)}))"
    )


def _feature_columns() -> dict[str, Column]:
    fine_log_scale = "3 * log2(1 + {})"
    return {
        "qual_step": _discretize("qual", 10_000, fine_log_scale),
        "depth_step": _discretize("dp", 10_000, fine_log_scale),
        "ref_reads_step": _discretize("ad_ref", 10_000, "log2(1 + {})"),
        "alt_reads_step": _discretize("ad_alt", 10_000, fine_log_scale),
        "vaf_step": _discretize("vaf", 1, "10 * sqrt({})"),
        "population_step": _discretize("max_pop_af", 1, "log10(1 + 1e5 * {})"),
        "is_hotspot": F.expr("int(hotspot <=> true)"),
        "is_consensus": F.expr("int(contains(caller, '_') <=> true)"),
    }


def score_calls(variants: DataFrame) -> DataFrame:
    """Estimate the PASS probability (``pass_score``) of every call, labelled or not.

    The train/test split is by sample. Calls whose filter is null or ``.`` are unlabelled.
    """
    features = _feature_columns()
    is_labelled = F.col("filter") != "."
    output_columns = [*CALL_KEY, "is_pass", "role"]
    calls = variants.select(
        *CALL_KEY,
        F.when(is_labelled, is_pass()).alias("is_pass"),
        role(is_labelled, "sample_id"),
        *alias_columns(**features),
    )
    training_bins = materialize(
        calls.filter(is_training())
        .groupBy(*features)
        .agg(F.expr("avg(int(is_pass)) AS label"), F.count("*").alias("weight"))
    )
    if training_bins.isEmpty():
        return calls.select(*output_columns, F.lit(_DEFAULT_SCORE).alias("pass_score"))

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = DecisionTreeRegressor(
        maxDepth=_TREE_DEPTH,
        minWeightFractionPerNode=_MIN_LEAF_SHARE,
        weightCol="weight",
        seed=0,
    ).fit(assembler.transform(training_bins))
    return model.transform(assembler.transform(calls)).selectExpr(
        *output_columns, "least(greatest(prediction, 0D), 1D) AS pass_score"
    )
