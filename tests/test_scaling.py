"""Tests for the physical plan properties needed to handle large or skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from oncoloom import workspace
from oncoloom.catalog import get_named_queries
from oncoloom.operators import relational
from oncoloom.plans.sql import SQL_FOLDER, SqlStatements
from oncoloom.sources.dataset import Dataset
from oncoloom.sources.landing import LandingTables
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.physical import get_query_plan, settings

QUERIES = get_named_queries()

# Make Spark plan for a few thousand rows as it would for terabytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one third of the rows have key 0."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, 1, 4).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )


def test_skew_safe_join_splits_hot_key_between_aggregations(skewed):
    joined_df = relational.skew_safe_join(
        skewed, skewed.groupBy("key").count(), ["key"]
    )
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.max("id"), F.max("count").alias("n"))
        .filter("n > 1")
    )
    assert_rows(totals_df, [(0, 59_997, 20_000)])
    assert "skew=true" in get_query_plan(totals_df)


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_query_plan(relational.first_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_tiled_join_distributes_hot_key_across_partitions(skewed):
    left_df = skewed.filter("id < 900")
    joined_df = relational.tiled_join(
        left_df, left_df.toDF("key", "other"), ["key"], tile_rows=10
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300 + 600
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(10_000, True), (1_000, False)]
)
def test_table_is_broadcast_only_below_threshold(
    spark, skewed, limit_bytes, is_broadcast
):
    keys_df = relational.broadcast_if_small(spark.range(100).toDF("key"), limit_bytes)
    matched_df = relational.skew_safe_join(skewed, keys_df, ["key"], "left_semi")
    assert ("BroadcastHashJoin" in get_query_plan(matched_df)) == is_broadcast
    assert matched_df.count() == 20_066


@pytest.mark.parametrize(
    "name", ["ingest_summary", "vcf_duplicate_calls", "likely_germline_calls"]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_dataset, monkeypatch, name
):
    monkeypatch.setattr(relational, "MAX_PRUNING_VALUES", 0)
    monkeypatch.setattr(relational, "is_small", lambda *_: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, odd_dataset)
        assert_matches_sql(
            result_df, odd_dataset, SqlStatements(SQL_FOLDER).compose(name)
        )
        assert "Broadcast" not in get_query_plan(result_df)


def test_reading_large_file_subset_decodes_only_selected_files(spark, monkeypatch):
    def fake_is_small(df):
        return "file_name" not in df.columns or df.count() < 100

    monkeypatch.setattr(relational, "is_small", fake_is_small)
    lines_df = spark.range(900).selectExpr(
        "'b1' dir_path", "string(id) file_name", "id line_no"
    )
    n_decoded = spark.sparkContext.accumulator(0)

    def count_decoded_rows(batches):
        for batch in batches:
            n_decoded.add(batch.num_rows)
            yield batch

    result_df = LandingTables(spark.range(0), lines_df).read_vcfs(
        lines_df.filter("line_no % 3 = 0"),
        lambda df: df.mapInArrow(count_decoded_rows, df.schema),
    )
    assert sorted(row.line_no for row in result_df.collect()) == list(range(0, 900, 3))
    assert n_decoded.value == 300


def test_gene_carriers_uses_predicate_pushdown_and_column_pruning(
    spark, generated_dataset
):
    plan = get_query_plan(
        QUERIES["gene_carriers"](spark, generated_dataset), "formatted"
    )
    assert "EqualTo(gene,KRAS), EqualTo(filter,PASS)" in plan
    assert "hgvsc" not in plan and "notes" not in plan


def test_small_load_scans_only_stored_keys_for_incoming_runs(spark, odd_dataset):
    store = Dataset(spark, odd_dataset).working_store("variants")
    incoming_df = store.variants.read().selectExpr(
        "*", "'' dir_path", "'' file_name", "pos line_no"
    )
    files_df = spark.createDataFrame(
        [("lab/007", "S-10.somatic.vcf")], ["dir_path", "file_name"]
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(store.new_calls(incoming_df, files_df), "formatted")
    assert "BroadcastHashJoin LeftSemi" in plan
    assert re.search(
        r"PartitionFilters: .*= 007.*\n.*\nReadSchema: \S*,alt:string>", plan
    )


def test_vcf_decode_avoids_shuffles_and_python_udfs(spark, generated_dataset):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(QUERIES["vcf_decode"](spark, generated_dataset))
    assert not re.search(r"\bExchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith(("vcf", "manifest"))]
)
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, odd_dataset, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(QUERIES[name](spark, odd_dataset), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
