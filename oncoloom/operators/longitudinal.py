"""Track how the mutations of a specimen or a patient change between timepoints.

Subjects with a single timepoint are dropped before their calls are compared. The remaining calls
are partitioned by subject *and* mutation, so a window partition has one row per batch or date,
regardless of how many calls the subject has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.functions.numbers import zero_if_null
from oncoloom.operators.relational import skew_safe_join
from oncoloom.schema import MUTATION_KEY, RUN_KEY
from oncoloom.workspace import materialize


def _get_repeat_timepoints(
    timepoints: DataFrame, subject_col: str, timepoint_col: str
) -> DataFrame:
    """Keep subjects with multiple timepoints and add each row's ``previous`` timepoint."""
    subject_window = Window.partitionBy(subject_col).orderBy(timepoint_col)
    return (
        timepoints.withColumn("previous", F.lag(timepoint_col).over(subject_window))
        .withColumn("next", F.lead(timepoint_col).over(subject_window))
        .filter("previous IS NOT NULL OR next IS NOT NULL")
        .drop("next")
    )


def _mutation_history_window(subject_col: str, timepoint_col: str) -> WindowSpec:
    return Window.partitionBy("pos", subject_col, "chrom", "ref", "alt").orderBy(
        timepoint_col
    )


def resequencing_concordance(variants: DataFrame) -> DataFrame:
    """Compare the PASS calls of each run with those of the specimen's previous batch."""
    calls = variants.filter(is_pass())
    n_previous = F.lag("n_calls").over(
        Window.partitionBy("sample_id").orderBy("batch_id")
    )
    call_counts = calls.groupBy(*RUN_KEY).agg(F.count("*").alias("n_calls"))
    runs = materialize(
        _get_repeat_timepoints(call_counts, *RUN_KEY).withColumn(
            "n_previous", n_previous
        )
    )

    history_window = _mutation_history_window(*RUN_KEY)
    vaf = F.col("vaf").cast("double")
    shared_stats = (
        skew_safe_join(calls, runs.select(*RUN_KEY, "previous"), RUN_KEY)
        .withColumn("last_seen", F.lag("batch_id").over(history_window))
        .withColumn("vaf_gap", F.abs(vaf - F.lag("vaf").over(history_window)))
        .filter("last_seen = previous")
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("n_shared"), F.avg("vaf_gap").alias("mean_vaf_gap"))
    )
    run_pairs = runs.filter(F.isnotnull("previous")).join(shared_stats, RUN_KEY, "left")
    return run_pairs.withColumns(zero_if_null("n_shared")).selectExpr(
        *RUN_KEY,
        "previous AS previous_batch_id",
        "n_shared",
        "n_previous - n_shared AS n_lost",
        "n_calls - n_shared AS n_gained",
        "n_shared / (n_calls + n_previous - n_shared) AS jaccard",
        "mean_vaf_gap",
    )


def build_patient_timeline(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Count new, retained and lost PASS mutations per visit, for patients with multiple visits."""
    visit_keys = ["patient_id", "collection_date"]
    calls = variants.filter(is_pass())
    dated_runs = samples.select(*RUN_KEY, *visit_keys).dropna(subset=visit_keys)
    runs = dated_runs.join(calls.select(*RUN_KEY).distinct(), RUN_KEY)
    runs = materialize(
        skew_safe_join(
            runs,
            _get_repeat_timepoints(runs.select(*visit_keys).distinct(), *visit_keys),
            visit_keys,
        )
    )

    visits = (
        skew_safe_join(calls, runs, RUN_KEY)
        .select(*visit_keys, "previous", *MUTATION_KEY)
        .distinct()
        .withColumn(
            "last_seen",
            F.lag("collection_date").over(_mutation_history_window(*visit_keys)),
        )
        .groupBy(
            *visit_keys,
            F.datediff("collection_date", "previous").alias("days_since_previous"),
        )
        .agg(
            F.count("*").alias("n_mutations"),
            F.count_if(F.isnull("last_seen")).alias("n_new"),
            F.count_if(F.expr("last_seen = previous")).alias("n_kept"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("collection_date")
    return visits.withColumn(
        "n_lost", F.lag("n_mutations", 1, 0).over(patient_window) - F.col("n_kept")
    )
