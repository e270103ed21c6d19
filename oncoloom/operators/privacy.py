"""De-identify the curated data and measure patient re-identification risk."""

import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.operators.relational import skew_safe_join
from oncoloom.schema import CALL_KEY, RUN_KEY

# Allowlist of columns exposed to researchers. All other non-key columns are withheld.
RESEARCH_CALL_COLUMNS = [
    "gene",
    "consequence",
    "impact",
    "hgvsp",
    "hotspot",
    "vaf",
    "ccf",
]
RESEARCH_SAMPLE_COLUMNS = [
    "tissue",
    "diagnosis",
    "disease_group",
    "tumor_purity",
    "qc_status",
]

# Spark redacts a config value from logs if its key contains "secret".
SECRET_CONFIG_KEY = "spark.oncoloom.dateShift.secret"


def get_date_shift_secret(spark: SparkSession) -> str:
    """Read the secret from the session config. A default would let anyone undo the date shift."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    raise ValueError(
        f"The date shift needs a secret; pass one or set {SECRET_CONFIG_KEY}"
    )


def _subject_id() -> Column:
    """Return a run's subject id, based on the patient id or, if that is null, the sample id."""
    return F.expr("coalesce('patient:' || patient_id, 'sample:' || sample_id)")


def deidentify_calls(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the PASS calls with run metadata, excluding patient id, notes and collection date."""
    calls = variants.filter(is_pass()).select(*CALL_KEY, *RESEARCH_CALL_COLUMNS)
    return skew_safe_join(
        calls, samples.select(*RUN_KEY, *RESEARCH_SAMPLE_COLUMNS), RUN_KEY
    )


def _make_offset_udf(secret: str, max_days: int) -> Callable[[str], Column]:
    """Build a UDF that maps subject ids to day offsets using an HMAC.

    A Python UDF keeps the secret in a closure. As an SQL literal it would be exposed in query
    plans and event logs.
    """
    key = secret.encode()

    def compute_offset(subject_id: str) -> int:
        digest = hmac.digest(key, subject_id.encode(), "sha256")
        raw_offset = int.from_bytes(digest, "big") % (2 * max_days) - max_days
        return raw_offset if raw_offset < 0 else raw_offset + 1

    @F.arrow_udf("int")
    def day_offset(subject_ids: pa.Array) -> pa.Array:
        return pa.array(map(compute_offset, subject_ids.to_pylist()), pa.int32())

    return day_offset


def shift_dates(samples: DataFrame, secret: str, max_days: int = 365) -> DataFrame:
    """Shift each patient's collection dates by one secret, non-zero offset, preserving intervals.

    The offset is deterministic for a given patient and secret, so it is stable across releases.
    """
    if not secret:
        raise ValueError("The date shift needs a secret that is not empty")
    runs = samples.select(*RUN_KEY, "collection_date", _subject_id().alias("subject"))
    subject_offsets = (
        runs.groupBy("subject")
        .agg(F.min("collection_date").alias("first_date"))
        .withColumn("offset", _make_offset_udf(secret, max_days)("subject"))
    )
    return skew_safe_join(runs, subject_offsets, ["subject"]).select(
        *RUN_KEY,
        F.date_add("collection_date", "offset").alias("shifted_date"),
        F.datediff("collection_date", "first_date").alias("days_since_first"),
    )


def reidentification_risk(samples: DataFrame, k: int = 5) -> DataFrame:
    """Check k-anonymity: flag diagnosis, tissue and month groups with fewer than ``k`` patients."""
    month = F.trunc("collection_date", "month").alias("collection_month")
    return (
        samples.groupBy("diagnosis", "tissue", month)
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct(_subject_id()).alias("n_patients"),
        )
        .withColumn("at_risk", F.col("n_patients") < k)
    )
