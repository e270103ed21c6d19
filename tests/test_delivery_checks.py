"""Test delivery checks against hand-computed results. All samples and calls are synthetic."""

from oncoloom.plans import manifests, vcf
from tests.support.builders import (
    VCF_HEADER,
    call,
    make_vcf_line_rows,
    record,
    write_dataset,
)
from tests.support.compare import assert_rows


def test_reports_samples_whose_batch_id_does_not_match_directory(spark, tmp_path):
    run_keys = [
        ("S1", "b1"),
        ("S2", "b9"),
        (" S2 ", "b9"),
        ("S3", "b9"),
        ("S3", " b1"),
        ("S4", ""),
    ]
    rows = [
        {
            "dir_path": "lab/b1",
            "row_no": n,
            "sample_id": sample_id,
            "batch_id": batch_id,
        }
        for n, (sample_id, batch_id) in enumerate(run_keys, start=1)
    ]
    result_df = manifests.manifest_batch_mismatches(
        spark, write_dataset(tmp_path, manifest_rows=rows)
    )
    assert_rows(result_df, [("lab/b1", "S2", "b9", "b1"), ("lab/b1", "S4", "", "b1")])


def test_split_alleles_assigns_depth_per_allele(spark, tmp_path):
    lines = [
        record(pos=5, alt="A,G", format="AD", values="10,3,7"),
        record(format="AD", values="1,2,3"),
    ]
    alleles_df = vcf.vcf_split_alleles(
        spark, write_dataset(tmp_path, vcf_lines=make_vcf_line_rows(lines))
    )
    assert_rows(
        alleles_df.select("pos", "allele_no", "n_alleles", "alt", "ad_ref", "ad_alt"),
        [(5, 1, 2, "A", 10, 3), (5, 2, 2, "G", 10, 7), (1, 1, 1, "T", None, None)],
    )


def test_reports_corrections_to_existing_calls_by_field(spark, tmp_path):
    existing_calls = [
        call(pos=pos, qual=50.0, gt="0/1", hotspot=False) for pos in (1, 2)
    ]
    lines = [
        record(),
        record(pos=2, id="rs1", qual=".", filter="low_depth"),
        record(pos=3, qual=9),
    ]
    dataset_dir = write_dataset(
        tmp_path, vcf_lines=make_vcf_line_rows(lines), variants=existing_calls
    )
    assert_rows(
        vcf.vcf_ignored_corrections(spark, dataset_dir).select(
            "pos", "field", "change"
        ),
        [(2, "vcf_id", "filled"), (2, "qual", "cleared"), (2, "filter", "changed")],
    )


def test_control_concordance_flags_contamination_and_reports_every_file(
    spark, tmp_path
):
    baseline = [record(pos=pos) for pos in range(4)]
    name = "S-00000000.somatic.vcf"
    files = {
        "a": baseline,
        "b": baseline,
        "c": baseline[:3],
        "tainted": baseline + [record(pos=pos) for pos in range(10, 30)],
        "broken": [*baseline, record(pos="x")],
        "bare": VCF_HEADER,
        "empty": [],
    }
    dataset_dir = write_dataset(
        tmp_path,
        landing_files=[
            {"dir_path": directory, "file_name": name} for directory in [*files, "a"]
        ],
        vcf_lines=[
            row
            for path, lines in files.items()
            for row in make_vcf_line_rows(lines, name, path)
        ],
    )
    expected = [
        ("a", 4, 0, 0, 1.0, "concordant"),
        ("b", 4, 0, 0, 1.0, "concordant"),
        ("c", 3, 1, 0, 0.75, "concordant"),
        ("tainted", 4, 0, 20, 1.0, "contaminated"),
        ("broken", 0, 4, 0, 0.0, "failed"),
        ("bare", 0, 4, 0, 0.0, "no_calls"),
        ("empty", 0, 4, 0, 0.0, "no_calls"),
    ]
    assert_rows(
        vcf.vcf_control_concordance(spark, dataset_dir).drop("file_name"), expected
    )
