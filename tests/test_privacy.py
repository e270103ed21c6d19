"""Tests for date shifting and name redaction. All names, numbers and secrets are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest
from oncoloom.operators import privacy
from tests.support.builders import make_df, read_table, sample
from tests.support.physical import get_query_plan

DAY = date(2026, 1, 1)

# Maps each note to its expected masked text, or None if it must remain unchanged.
NOTE_CASES = {
    "slide was cut again": None,
    "the slide and the patient file were checked": None,
    "Slide cracked; patient informed": None,
    '17 \N{MICRO SIGN}m sections at -80 C, tube "rush", shelf A\\B, FFPE, DNA 2.5 ng': None,
    "Zorbel Quaxley asked for a copy": "[NAME] asked for a copy",
    "ask Quaxley's aide or Vim J. O'Drax-Lee": "ask [NAME] aide or [NAME]",
    "signed by Prof. \N{LATIN CAPITAL LETTER E WITH ACUTE}bral Slide.": "signed by [NAME].",
    "seen by Dr zorbel today": "seen by [NAME] today",
    "Patient Slide called": "Patient [NAME] called",
    "DOB 01/03/1962, seen 2026-01-05 and Jan 5, 2026": "DOB [DATE], seen [DATE] and [DATE]",
    "call 555-0164 or write to a.b@clinic.invalid.": "call [PHONE] or write to [EMAIL].",
    "chart no. ZX782956, procedure Q949.6\n\tdone": "chart no. [ID], procedure [ID]\n\tdone",
    "JOHN SMITH called": "[NAME] called",
    "spoke with maria lopez": "spoke with [NAME]",
    "Hemolyzed specimen. Rerun on NovaSeq with Illumina kit": None,
    "Necrosis noted; Ki67 high": None,
    "": None,
}


def offsets(spark, rows, secret="first made-up secret"):
    shifted_rows = privacy.shift_dates(
        make_df(spark, "samples", rows), secret
    ).collect()
    return {row.sample_id: (row.shifted_date - DAY).days for row in shifted_rows}


def test_offsets_are_uniform_deterministic_and_secret_dependent(spark):
    rows = [
        sample(f"S{n}", patient_id=f"P{n}", collection_date=DAY) for n in range(14_600)
    ]
    baseline_offsets = offsets(spark, rows)
    frequencies = Counter(baseline_offsets.values())
    assert (
        set(frequencies) == set(range(-365, 366)) - {0}
        and max(frequencies.values()) < 50
    )
    assert offsets(spark, rows[:50]).items() <= baseline_offsets.items()
    assert (
        len(
            offsets(spark, rows[:50], "second made-up secret").items()
            & baseline_offsets.items()
        )
        < 3
    )


def test_date_shift_preserves_intervals_within_subject(spark):
    later_date = date(2026, 1, 31)
    rows = [
        sample("S1", patient_id="X", collection_date=DAY),
        sample("S2", patient_id="X", collection_date=later_date),
        sample("S3", patient_id="X"),
        sample("X", "b1", collection_date=later_date),
        sample("X", "b2", collection_date=date(2026, 2, 2)),
    ]
    shifted_rows = sorted(
        privacy.shift_dates(make_df(spark, "samples", rows), "made up").collect()
    )
    assert [row.days_since_first for row in shifted_rows] == [0, 30, None, 0, 2]
    first, second, undated, other_first, other_second = (
        row.shifted_date for row in shifted_rows
    )
    assert ((second - first).days, undated, (other_second - other_first).days) == (
        30,
        None,
        2,
    )
    assert other_first != second


def test_secret_is_required_and_not_exposed_in_query_plan(spark):
    samples_df = make_df(spark, "samples", [sample()])
    assert "swordfish" not in get_query_plan(
        privacy.shift_dates(samples_df, "swordfish"), "extended"
    )
    with pytest.raises(ValueError, match="secret"):
        privacy.shift_dates(samples_df, "")
