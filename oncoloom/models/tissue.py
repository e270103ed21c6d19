"""Predict a tumour's tissue of origin from its mutations using multinomial naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    Interaction,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_protein_altering, is_pass
from oncoloom.models.split import is_training, role
from oncoloom.operators.profiles import SUBSTITUTION_CLASSES, substitution_class
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

# Effective observation counts for a run's altered genes and spectrum. Fixed weights prevent
# a hypermutated tumour's counts from dominating training or its own prediction.
_GENE_WEIGHT = 4.0
_SPECTRUM_WEIGHT = 10


def _aggregate_run_features(variants: DataFrame) -> DataFrame:
    """Aggregate the altered genes, hotspot genes and substitution spectrum of each run.

    Set sizes are bounded by the number of genes in the genome, regardless of the call count.
    """
    spectrum = [
        F.expr(
            f"{_SPECTRUM_WEIGHT} * count_if(change = '{name}') / (count(change) + 1) AS {name}"
        )
        for name in SUBSTITUTION_CLASSES
    ]
    return (
        variants.filter(is_pass())
        .withColumn("change", substitution_class())
        .groupBy(*RUN_KEY)
        .agg(
            F.collect_set(F.when(is_protein_altering(), F.col("gene"))).alias(
                "altered"
            ),
            F.collect_set(F.when(F.col("hotspot"), F.col("gene"))).alias("hotspots"),
            *spectrum,
        )
    )


def _with_features(runs: DataFrame) -> DataFrame:
    """Add a ``features`` vector, using the genes altered in the training set as the vocabulary."""
    training = runs.filter(is_training())
    n_genes = training.select(F.explode("altered")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="altered", outputCol="genes", vocabSize=max(n_genes, 1)
    )
    encoder = vectorizer.fit(training)
    runs = encoder.transform(runs)
    runs = encoder.transform(
        runs, {encoder.inputCol: "hotspots", encoder.outputCol: "hotspot_genes"}
    )
    runs = runs.withColumn("gene_weight", _GENE_WEIGHT / F.sqrt(F.size("altered") + 1))
    runs = Interaction(
        inputCols=["gene_weight", "genes"], outputCol="weighted"
    ).transform(runs)
    feature_columns = ["weighted", "hotspot_genes", *SUBSTITUTION_CLASSES]
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        runs
    )


def predict_tissue(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the most likely tissue and its probability for every run with a PASS call.

    The train/test split is by patient, because samples from the same patient share mutations.
    Both prediction columns are null if there are no training rows.
    """
    subject_id = F.coalesce("patient_id", "sample_id")
    labels = samples.select(*RUN_KEY, "tissue", role(F.isnotnull("tissue"), subject_id))
    runs = materialize(labels.join(_aggregate_run_features(variants), RUN_KEY))
    label_indexer = StringIndexer(inputCol="tissue", outputCol="label").fit(
        runs.filter(is_training())
    )
    if not label_indexer.labels:
        return runs.selectExpr(
            *labels.columns,
            "string(NULL) AS predicted_tissue",
            "double(NULL) AS confidence",
        )
    runs = _with_features(runs)
    model = NaiveBayes().fit(label_indexer.transform(runs.filter(is_training())))
    return model.transform(runs).select(
        *labels.columns,
        F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_tissue"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
