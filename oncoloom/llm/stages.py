"""Pipeline stages that transform raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus folder. All but the
last preserve the input columns. Edge cases are handled as documented by the underlying operators,
and every stage accepts empty input.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.llm.decontamination import find_contamination
from oncoloom.llm.distribution import read_table, stage_table
from oncoloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from oncoloom.llm.near_duplicates import drop_near_duplicates
from oncoloom.llm.packing import pack_documents
from oncoloom.llm.substring_dedup import remove_repeated_words
from oncoloom.llm.tokenizer import BytePairTokenizer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_IDENTIFIED_SHARE = 0.6


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and an ``others`` struct of every column except ``text``.

    Nesting prevents operator outputs from overwriting input columns with the same name.
    """
    passthrough_cols = [_quoted_column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _restore_passthrough_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").select(
        *map(_quoted_column, docs.columns)
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that have no letters, use an unknown script, or are too ambiguous to identify.

    Documents that mix known languages are kept. The model is trained on the input's ``lang``
    column; if no document is labelled, all are dropped.
    """
    predictions_df = identify_languages(
        _nest_passthrough_columns(docs), fit_language_model(docs)
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("identified") >= MIN_IDENTIFIED_SHARE
    )
    return _restore_passthrough_columns(predictions_df.filter(is_identified), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is updated if present. Documents without duplicate passages are unchanged.
    """
    deduped_df = remove_repeated_words(_nest_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(n_removed > 0, length(text), others.n_chars)")
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _restore_passthrough_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item from the folder's ``benchmark`` table."""
    flagged_df = find_contamination(
        _nest_passthrough_columns(docs), read_table(spark, folder, "benchmark")
    )
    return _restore_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return segments with token ids and checksums."""
    return pack_documents(docs, BytePairTokenizer.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def run_stages(
    spark: SparkSession, folder: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply the stages to the folder's ``documents``, writing each result to the shared folder."""
    df = read_table(spark, folder, "documents")
    for _, stage in stages:
        df = stage_table(stage(spark, df, folder))
    return df
