"""Tests for VCF record decoding. All lines are synthetic, and many are deliberately malformed."""

import pytest

from oncoloom.functions import numbers
from oncoloom.operators import vcf
from tests.support.builders import make_vcf_line_rows, make_df, record
from tests.support.compare import assert_rows

CSQ = "CSQ=GENE1|missense_variant|MODERATE|c.9A>G|p.Lys3Arg|1/4"

DECODE_CASES = [
    (record(pos=" +07", id=".", qual="."), {"pos": 7, "vcf_id": None, "qual": None}),
    (
        record(chrom="", alt="A,G", filter="."),
        {"chrom": "", "alt": "A,G", "filter": "."},
    ),
    (
        record(info="CALLER=a; CALLER =b=c"),
        {"caller": "b=c", "hotspot": False, "gene": None},
    ),
    (record(info="CALLER=a;CALLER;HOTSPOT;;"), {"caller": None, "hotspot": True}),
    (record(info="CALLER=;HOTSPOT=0"), {"caller": "", "hotspot": True}),
    (record(info="HOTSPOT;HOTSPOT="), {"hotspot": False}),
    (record(info="MAX_POP_AF=2.5e-1;CCF=50"), {"max_pop_af": 0.25, "ccf": 50.0}),
    (record(info="CCF;GNOMAD_AF_POPMAX=1d"), {"ccf": None, "gnomad_af_popmax": None}),
    (
        record(info=CSQ),
        {"gene": "GENE1", "hgvsp": "p.Lys3Arg", "exon": "1/4", "mane_select": None},
    ),
    (record(info=f"{CSQ}|T1.2|extra"), {"mane_select": "T1.2"}),
    (
        record(info="CSQ;CSQ=GENE1|x|LOW|.||"),
        {"hgvsc": ".", "hgvsp": None, "exon": None},
    ),
    (record(info=f"{CSQ},GENE2|y"), {"exon": "1/4,GENE2", "mane_select": "y"}),
    (
        record(format="DP:AD", values="9:6,3"),
        {"gt": None, "dp": 9, "ad_ref": 6, "ad_alt": 3},
    ),
    (
        record(format="DP:AD", values="9.0:6,2,1"),
        {"dp": None, "ad_ref": None, "ad_alt": None},
    ),
    (record(format="VAF:VAF", values="0.1:37.5"), {"vaf": 0.375}),
    (record(format="VAF", values="1"), {"vaf": 1.0}),
    (record(format="VAF:AD", values="50%:5,5"), {"vaf": None}),
]


def test_fields_are_decoded(spark):
    lines_df = make_df(
        spark, "vcf_lines", make_vcf_line_rows(line for line, _ in DECODE_CASES)
    )
    rows = (
        vcf.transform_accepted_records(lines_df, vcf.decode)
        .orderBy("line_no")
        .collect()
    )
    for row, (line, expected) in zip(rows, DECODE_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected, line


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("chr1\t5\t.\tA\tC\t9\tPASS\tCALLER=x", ("column_count", False, 10, 8)),
        (record(format="GT:DP", pos="x"), ("format_length", False, 2, 1)),
        (record(info="CSQ=A; CSQ ", format="GT:DP"), ("bare_csq", True, None, None)),
        (record(pos=2**63), ("bad_pos", True, None, None)),
        ("##source=\N{REPLACEMENT CHARACTER}", ("encoding", True, None, None)),
    ],
)
def test_nonfatal_error_rejects_line_and_fatal_error_rejects_file(spark, line, fault):
    malformed_file_rows = make_vcf_line_rows(
        [record(), line, "", "#comment"], "S1.somatic.vcf"
    )
    lines_df = make_df(
        spark,
        "vcf_lines",
        malformed_file_rows + make_vcf_line_rows([record()], "S2.v2.somatic.vcf"),
    )
    assert_rows(
        vcf.report_rejected_lines(lines_df), [("lab/b1", "S1.somatic.vcf", 2, *fault)]
    )
    runs_df = vcf.transform_accepted_records(lines_df, vcf.decode).select(
        "sample_id", "batch_id"
    )
    assert_rows(runs_df, [("S2", "b1")] if fault[1] else [("S1", "b1"), ("S2", "b1")])


def test_parse_number_uses_fast_path_only_for_plain_decimals(spark, monkeypatch):
    fast_path_cases = {"7": 7.0, "007.50": 7.5, ".5": 0.5, "5.": 5.0}
    other_cases = {
        "-1": -1.0,
        " 2": 2.0,
        "1e2": 100.0,
        "1f": None,
        "1.2.3": None,
        ".": None,
        "": None,
    }
    df = spark.createDataFrame(
        [(text,) for text in fast_path_cases | other_cases], "text string"
    )
    assert (
        dict(df.select("text", numbers.parse_number("text")).collect())
        == fast_path_cases | other_cases
    )
    monkeypatch.setattr(numbers, "_NUMBER", "(matches nothing)")
    parsed_without_regex = dict(
        df.select("text", numbers.parse_number("text")).collect()
    )
    assert parsed_without_regex == fast_path_cases | dict.fromkeys(other_cases)
