"""Split rows into training, test and unlabelled sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDs ending in these digits (about 20%) are held out for testing.
_TEST_ID_SUFFIXES = ["0", "5"]


def role(is_labelled: Column, subject_id: Column | str) -> Column:
    """Return a ``role`` column with the value ``train``, ``test`` or ``unlabelled``.

    The split is deterministic by subject ID, so no subject appears in both train and test.
    """
    is_held_out = F.right(subject_id, F.lit(1)).isin(_TEST_ID_SUFFIXES)
    split = F.when(is_held_out, "test").otherwise("train")
    return F.when(is_labelled, split).otherwise("unlabelled").alias("role")


def is_training() -> Column:
    """Return whether the row is in the training set."""
    return F.col("role") == "train"
