"""Tests for manifest cell cleaning, row deduplication and CSV parsing."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from oncoloom.operators import manifests
from oncoloom.plans.manifests import manifest_freeform_dates, manifest_header_drift
from oncoloom.schema import MANIFEST_COLUMNS, REQUIRED_MANIFEST_COLUMNS
from oncoloom.sources.dataset import Dataset
from tests.support.builders import manifest, read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_csv import parse_csv_records

CELL_PARSING_CASES = {
    "collection_date": {
        "2026-03-08": date(2026, 3, 8),
        "2026/3/8": date(2026, 3, 8),
        "08/03/2026": date(2026, 3, 8),
        "03/28/2026": date(2026, 3, 28),
        "8-3-2026": date(2026, 3, 8),
        "8.3.2026": date(2026, 3, 8),
        "\tMar  8\N{NO-BREAK SPACE}2026 ": date(2026, 3, 8),
        "march 8, 2026": date(2026, 3, 8),
        "8 MARCH 2026": date(2026, 3, 8),
        "29-Feb-2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["29-Feb-2026", "3.28.2026", "8/3/26", "Mar 2026", "Marc 8 2026", " "]
        ),
    },
    "tumor_purity": {
        **{
            "0.25": 0.25,
            "25%": 0.25,
            " 25 % ": 0.25,
            "25": 0.25,
            "2.5e-1": 0.25,
            "0.5%": 0.005,
        },
        **{"1": 1.0, "0": 0.0, "150": 1.5, "-0.5": -0.5},
        **dict.fromkeys(["0,25", "0.25f", "25%%", "%", "1_0", ""]),
    },
    "sex_reported": {
        "f": "F",
        " Female": "F",
        "M": "M",
        "MALE": "M",
        "unknown": None,
        "": None,
    },
    "sequencing_platform": {
        **{"novaseq6000": "NovaSeq 6000", "Nova-Seq x ": "NovaSeq X"},
        **{" Other One ": "Other One", "": "", None: ""},
    },
    "qc_status": {"Pass ": "PASS", "hold": "HOLD", " ": None},
    "tissue": {" Renal  Pelvis": "renal  pelvis", "": None},
    "sample_id": {"\x1f s-1\t": "s-1", " ": "", None: ""},
}

FREEFORM_DATES = {
    "2026-06-04 09:30": (date(2026, 6, 4), date(2026, 6, 4), "day"),
    "2026-06-04T23:30:15.5-05:00": (date(2026, 6, 4), date(2026, 6, 4), "day"),
    "4/6/26": (date(2026, 6, 4), date(2026, 6, 4), "day"),
    "6/24/99 at 9:30 pm": (date(1999, 6, 24), date(1999, 6, 24), "day"),
    "20260604": (date(2026, 6, 4), date(2026, 6, 4), "day"),
    "04JUN2026": (date(2026, 6, 4), date(2026, 6, 4), "day"),
    "Thursday, 3rd of Sept. 2026": (date(2026, 9, 3), date(2026, 9, 3), "day"),
    "Feb 2024": (date(2024, 2, 1), date(2024, 2, 29), "month"),
    "2026-06": (date(2026, 6, 1), date(2026, 6, 30), "month"),
    " Q2 2026": (date(2026, 4, 1), date(2026, 6, 30), "quarter"),
    "2026": (date(2026, 1, 1), date(2026, 12, 31), "year"),
    **dict.fromkeys(
        ["31/02/2026", "2026-13-01", "tbd", "1234", "40-50"], (None, None, None)
    ),
}


@pytest.mark.parametrize("field", CELL_PARSING_CASES)
def test_cells_are_cleaned(spark, field):
    manifest_df = manifest(spark, [{field: cell} for cell in CELL_PARSING_CASES[field]])
    cleaned = [
        row[field]
        for row in manifests.parse_field(manifest_df, field).orderBy("row_no").collect()
    ]
    assert dict(zip(CELL_PARSING_CASES[field], cleaned)) == pytest.approx(
        CELL_PARSING_CASES[field]
    )


@pytest.mark.parametrize(
    ("rows", "kept_row_no"),
    [
        ([{"tumor_purity": "0.5"}, {"tumor_purity": "50%", "tissue": "lung"}], 2),
        ([{"tumor_purity": "50%"}, {"tumor_purity": "50"}], 2),
        ([{"collection_date": "soon"}, {"tumor_purity": "0"}], 2),
        ([{"tissue": "lung"}, {"notes": "redraw"}], 1),
    ],
    ids=["most complete", "not in per cent", "scored after cleaning", "earliest"],
)
def test_deduplication_keeps_top_ranked_row_per_key(spark, rows, kept_row_no):
    assert_rows(
        manifests.clean_and_deduplicate(manifest(spark, rows)).select("row_no"),
        [(kept_row_no,)],
    )


def test_cleaning_is_idempotent(spark, odd_dataset):
    cleaned_df = manifests.clean_text_and_codes(
        Dataset(spark, odd_dataset).manifest_rows
    )
    assert_rows(manifests.clean_text_and_codes(cleaned_df), collect_rows(cleaned_df))


def test_freeform_dates_are_recovered_with_their_precision(spark):
    cells = [*FREEFORM_DATES, "2026-06-04", " ", None]
    recovered_df = manifests.recover_dates(
        manifest(spark, [{"collection_date": c} for c in cells])
    )
    expected = [
        (cell, *period, period[0] is not None)
        for cell, period in FREEFORM_DATES.items()
    ]
    assert_rows(recovered_df.drop("dir_path", "row_no"), expected)


def test_lenient_parsing_adds_day_precision_dates_and_preserves_strict_dates(spark):
    strict_cases = {
        cell: day for cell, day in CELL_PARSING_CASES["collection_date"].items() if day
    }
    lenient_cases = {
        cell: day if day == end else None
        for cell, (day, end, _) in FREEFORM_DATES.items()
    }
    manifest_df = manifest(
        spark, [{"collection_date": cell} for cell in strict_cases | lenient_cases]
    )
    parsed_df = manifests.parse_field(
        manifests.with_loose_dates(manifest_df), "collection_date"
    )
    assert_rows(
        parsed_df.select("row_no", "collection_date"),
        enumerate((strict_cases | lenient_cases).values(), 1),
    )


def test_recovery_lists_exactly_the_unparsed_dates(spark, dataset):
    dates_df = manifests.parse_field(
        Dataset(spark, dataset).manifest_rows, "collection_date"
    )
    unparsed_rows = collect_rows(
        dates_df.filter("status = 'unparsed'").select("dir_path", "row_no")
    )
    assert_rows(
        manifest_freeform_dates(spark, dataset).select("dir_path", "row_no"),
        unparsed_rows,
    )


def test_header_drift_matches_python_reference(spark, dataset):
    expected = []
    for upload in read_table(dataset, "manifest_uploads"):
        counts = Counter(next(iter(parse_csv_records(upload["csv_text"])), []))
        findings = {
            name: "missing" for name in REQUIRED_MANIFEST_COLUMNS if name not in counts
        }
        findings |= {name: "repeated" for name, n in counts.items() if n > 1}
        findings |= {name: "unknown" for name in counts if name not in MANIFEST_COLUMNS}
        expected += [
            (upload["dir_path"], *item, counts[item[0]]) for item in findings.items()
        ]
    assert_rows(manifest_header_drift(spark, dataset), expected)
