"""Detect identity conflicts between sample records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.graphs import connected_components
from oncoloom.operators.relational import skew_safe_join
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize


def _find_conflicting_subjects(
    samples: DataFrame, subject_col: str, attribute_col: str, flag_col: str
) -> DataFrame:
    """Return the subjects with more than one distinct value of ``attribute_col``."""
    return (
        samples.filter(F.isnotnull(subject_col))
        .groupBy(subject_col)
        .agg((F.count_distinct(attribute_col) > 1).alias(flag_col))
        .filter(flag_col)
    )


def find_identity_conflicts(samples: DataFrame) -> DataFrame:
    """Return the runs with evidence of a sample swap or mislabelling.

    ``sex_mismatch``: reported and inferred sex differ. ``patient_conflict``: the specimen is
    assigned to multiple patients. ``patient_sex_conflict``: the patient has both inferred sexes.
    """
    flag_cols = ["sex_mismatch", "patient_conflict", "patient_sex_conflict"]
    patient_conflicts = _find_conflicting_subjects(
        samples, "sample_id", "patient_id", "patient_conflict"
    )
    sex_conflicts = _find_conflicting_subjects(
        samples, "patient_id", "sex_inferred", "patient_sex_conflict"
    )
    sex_mismatch_expr = "sex_reported <> sex_inferred AS sex_mismatch"
    runs = samples.selectExpr(*RUN_KEY, "patient_id", sex_mismatch_expr)
    runs = skew_safe_join(
        skew_safe_join(runs, patient_conflicts, ["sample_id"], "left"),
        sex_conflicts,
        ["patient_id"],
        "left",
    )
    return runs.fillna(False, flag_cols).filter(" OR ".join(flag_cols))


def build_identity_groups(samples: DataFrame) -> DataFrame:
    """Group the runs that are transitively linked by specimen or patient ids.

    Only a specimen assigned to multiple patients links patients, so connected components are
    computed on those few conflicts and all other runs get their group through a join.
    """
    min_patient_ids = materialize(
        samples.filter(F.isnotnull("patient_id"))
        .groupBy("sample_id")
        .agg(F.min("patient_id").alias("node"))
    )
    runs = skew_safe_join(
        samples.select(*RUN_KEY, "patient_id"), min_patient_ids, ["sample_id"], "left"
    )
    components = connected_components(
        runs.filter("patient_id <> node").select("patient_id", "node")
    )

    # Key each group by its minimum patient id, or by sample id if the specimen has no patient.
    group_keys = ["lowest_patient", "lone_specimen"]
    runs = skew_safe_join(runs, components, ["node"], "left").selectExpr(
        *RUN_KEY,
        "patient_id",
        "coalesce(component, node) AS lowest_patient",
        "if(node IS NULL, sample_id, NULL) AS lone_specimen",
    )
    groups = runs.groupBy(*group_keys).agg(
        F.min("sample_id").alias("group_id"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
    return skew_safe_join(runs, groups, group_keys).drop("patient_id", *group_keys)
