"""Turn raw documents into packed training sequences using the ``oncoloom.llm`` operators."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.llm import stages

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the packed sequence segments."""
    return stages.run_stages(spark, sf_dir, STAGES)
