"""Generate a random cohort from edge-case values.

All data is synthetic, and much of it is deliberately corrupted.
"""

import csv
import io
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from random import Random

from oncoloom.schema import MANIFEST_COLUMNS
from tests.support.builders import VCF_HEADER, make_vcf_line_rows, sample

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
UNDECODABLE = "\N{REPLACEMENT CHARACTER}"
ACCENTED = "\N{LATIN CAPITAL LETTER E WITH ACUTE}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
ASTRAL = "\N{DNA DOUBLE HELIX}"
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

BATCHES = ["batch_2026_01", "batch_2026_02", "batch_2026_03", "007", "a b%2F=c"]
SAMPLE_IDS = [
    "S-10",
    "S-11",
    "S-00000000",
    "s-10",
    "_ctl",
    "S 1+N",
    "",
    ASTRAL,
    WIDE_LETTER,
]
GENES = ["KRAS", "KRAS", "TP53", "kras", "", None, ASTRAL, WIDE_LETTER]
GENES += [f"G{n}" for n in range(24)]
IMPACTS = ["HIGH", "MODERATE", "MODERATE", "LOW", "MODIFIER", "high", "", None]
FRACTIONS = [0.0, 0.01, 0.125, 0.3, 0.55, 0.8, 0.03125, 1.0, 1.5, -0.2, None]
NOTES = [
    "",
    " \t",
    'said "hold", shelf A\\B',
    f"Dr{NO_BREAK_SPACE}Ann  Lee\r\nsaw it\n",
    " Prof. Dr. Kim Roe and dr. Poe, Mrs",
    "x@example.invalid 3rd $1 Ms.. A",
]

MANIFEST_CELLS = {
    "sample_id": SAMPLE_IDS,
    "patient_id": ["P-1", "P-2", "p-1", ""],
    "batch_id": [*BATCHES[:2], ""],
    "collection_date": [
        *"2026-1-5 2026/02/30 03/02/2026 02/13/2026 13-13-2026 1.2.2026 2.13.2026".split(),
        *"0001-01-01 0000-01-01 1582-10-10 29-feb-2024 29-Feb-2023 5/1/26 2026-01-05T10".split(),
        *[
            "MAY  3,\t2026",
            "Sept 3 2026",
            "3 september 2026",
            "2026-01/05",
            "12026-01-05",
            "",
        ],
    ],
    "tissue": ["LUNG", "lung", ACCENTED, ""],
    "diagnosis": ["Tumour  of lung", ""],
    "disease_group": ["Thoracic", ""],
    "tumor_purity": "0|.5|5.|45%|1|1.1|140|-3|nan|-NaN|inf%|1e400|4e1|.4f|1_0|%|5%%|4 %".split(
        "|"
    ),
    "sex_reported": ["f", "FEMALE", "Male", "u", ""],
    "sex_inferred": ["F", "m", "fem", ""],
    "sequencing_platform": [
        "nova-seq 6000",
        "NOVASEQX",
        f"NovaSeq{NO_BREAK_SPACE}X",
        "Other",
        "",
    ],
    "qc_status": ["pass", "FAIL", "maybe", ""],
    "notes": NOTES,
    "library_prep": ["kit", ""],
}

INFO_ENTRIES = [
    *[
        "CALLER=mutect2",
        " CALLER =a=b ",
        "CALLER=",
        "CALLER",
        "caller=x",
        "",
        " ",
        ".",
        "=v",
    ],
    *[
        "HOTSPOT",
        "HOTSPOT=",
        "HOTSPOT=0",
        f"{NO_BREAK_SPACE}HOTSPOT ",
        "X=CSQ",
        "XCSQ",
        "TWO WORDS",
    ],
    *[
        "MAX_POP_AF=3e-05",
        "MAX_POP_AF=.",
        "CCF= .5",
        "CCF",
        "CCF=nan",
        "GNOMAD_AF_POPMAX=1d",
    ],
    *[
        "CSQ=KRAS|missense|MODERATE|c.1A>C|p.X|2/5",
        "CSQ=KRAS|a|HIGH|||.|T1|more",
        "CSQ=",
    ],
    *["CSQ;CSQ=TP53", "CSQ=,A|x|LOW,,B|y|HIGH,C|z|HIGH", "CSQ=A|x|odd,B"],
]
FORMAT_VALUES = {
    "GT": ["0/1", ".", ""],
    "AD": ["7,3", " 7 , -3", "7", "7,3,1", "7,", "2147483648,1", "."],
    "DP": ["10", "+10", "10.0", ".", "2147483648"],
    "VAF": [
        "0.3",
        "0",
        "1",
        "56.14",
        "150",
        "0.8",
        "-1",
        "41%",
        ".",
        "nan",
        "Infinity",
    ],
    "vaf": ["0.9"],
    "": ["x"],
}
OTHER_LINES = [
    *[
        "",
        " ",
        "# note",
        "chr1\t5\t.\tA",
        "chr1\t5\t.\tA\tC\t.\t.\t.\tGT:DP\t0/1",
        "\t" * 10,
    ],
    *[
        "##INFO=<ID=CCF,Number=1,Type=Float>",
        "##INFO=<ID=CCF,Type=String",
        "##INFO=<ID=,Type=X>",
    ],
    *[
        "##FORMAT=<ID=GT>",
        "##FORMAT=<ID=ZZ,Type=,Type=Y>",
        "chr1\tx\t.\tA\tC\t.\t.\t.\tGT\t1:2",
    ],
]
FATAL_LINES = [
    f"##note={UNDECODABLE}",
    "chr1\t5\t.\tA\tC\t.\t.\tCSQ=A; CSQ \tGT:DP\t0/1",
    "chr1\t5.0\t.\tA\tC\t.\t.\t.\tGT\t0/1",
    "chr1\t9223372036854775808\t.\tA\tC\t.\t.\t.\tGT\t0/1",
]

SAMPLE_VALUES = {
    "patient_id": [*(f"P-{n}" for n in range(14)), "S-10", "", None, None],
    "collection_date": [
        *(date(2026, 1, 5) + timedelta(n) for n in (0, 26, 55, -9615)),
        None,
    ],
    "tissue": ["lung", "lung", "colon", "", None],
    "diagnosis": [
        *[
            "tumour",
            "Tumour ",
            "tumor",
            "tumr",
            "tmr",
            "tumuor",
            f"tum{ASTRAL}r",
            "a",
            "b",
            "ab",
        ],
        *[f"tu{WIDE_SPACE} mour", " ", None],
    ],
    "disease_group": ["Thoracic", "", None],
    "tumor_purity": [*FRACTIONS, nan],
    "sex_reported": ["F", "M", "f", None],
    "sex_inferred": ["F", "F", "M", None],
    "sequencing_platform": ["NovaSeq X", "NovaSeq 6000", "", None],
    "qc_status": ["PASS", "PASS", "PASS", "FAIL", "pass", None],
    "notes": [*NOTES, None],
    "library_prep": ["kit", None],
    "ingested_at": [datetime(2026, 4, 5, 2, 30, 0, 123456), None],
}
CALL_VALUES = {
    "vcf_id": ["rs1", None],
    "qual": [3.5, 20.0, 90.0, -1.0, None],
    "filter": ["PASS"] * 10 + ["germline_risk", "low_depth", "pass", ".", "", None],
    "caller": ["mutect2", "mutect2_strelka2", "", None],
    "max_pop_af": [*FRACTIONS, nan],
    "hotspot": [True, False, None],
    "ccf": [*FRACTIONS, nan, None, None, None],
    "gnomad_af_popmax": [0.0, inf, None],
    "gene": GENES,
    "impact": IMPACTS,
    "exon": ["2/5", "2/5\n", ".", None],
    "mane_select": ["T1", None],
    "gt": ["0/1", "1/1", "1/2", None],
    "ad_ref": [0, 7, 70, -1, 2**31 - 1, None],
    "ad_alt": [0, 3, 30, 2**31 - 1, None],
    "dp": [0, 9, 10, 101, -1, 2**31 - 1, None],
    "vaf": FRACTIONS,
    "ingested_at": SAMPLE_VALUES["ingested_at"],
}
# Includes the int64 limits and evenly spaced positions that cross a multiple of 2**20.
POSITIONS = [-(2**63), 0, 1, 2, 1_000_000, 1_000_001, 2**63 - 1]
POSITIONS += [2**20 + 500 * step for step in range(-6, 6)]


def _random_row(rng: Random, choices: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_manifest_cells(rng: Random) -> dict:
    padding = ["", "", "", " ", "\t", NO_BREAK_SPACE, WIDE_SPACE + "\x1f"]

    def add_noise(cell: str) -> str | None:
        prefix, suffix = rng.choices(padding, k=2)
        return None if rng.random() < 0.05 else prefix + cell + suffix

    return {
        name: add_noise(cell) for name, cell in _random_row(rng, MANIFEST_CELLS).items()
    }


def _random_upload_text(rng: Random) -> str:
    header = rng.sample(MANIFEST_COLUMNS, rng.choice([11, 14, 14]))
    header += rng.sample(["notes", "slot", " tissue", "", "a,b"], rng.choice([0, 0, 2]))
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "", BYTE_ORDER_MARK, "\n", BYTE_ORDER_MARK + "\r\n"]))
    records = [header]
    for _ in range(rng.choice([0, 3, 8])):
        cells = _random_manifest_cells(rng)
        records.append(
            [cells.get(name) for name in (*header, "notes")][: rng.randint(9, 18)]
        )
    for cells in records:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(cells)
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _random_data_line(rng: Random) -> str:
    format_keys = rng.choices(list(FORMAT_VALUES), k=rng.randint(1, 6))
    columns = [
        rng.choice(["chr1", "chr1", "1", ""]),
        rng.choice(["1", "2", "+2", " 02 ", "-5", "1000000", "9223372036854775807"]),
        rng.choice([".", "rs1", ""]),
        "C",
        rng.choice(["T", "T", "A,G", "."]),
        rng.choice(["50", ".", "5e1", "0x1p3", "-inf", "1e39"]),
        rng.choice(["PASS", "PASS", "PASS", ".", ""]),
        ";".join(rng.choices(INFO_ENTRIES, k=rng.randint(0, 7))),
        ":".join(format_keys),
        ":".join(rng.choice(FORMAT_VALUES[key]) for key in format_keys),
    ]
    return "\t".join(columns)


def _random_vcf_lines(rng: Random) -> list[str]:
    if rng.random() < 0.1:
        return []
    malformed_headers = [[], VCF_HEADER[:1], [BYTE_ORDER_MARK + VCF_HEADER[0]]]
    header = rng.choice([VCF_HEADER] * 5 + malformed_headers)
    body = [_random_data_line(rng) for _ in range(rng.randint(0, 12))]
    body += body[:1] + rng.sample(OTHER_LINES, 2)
    body += rng.sample(FATAL_LINES, rng.choice([0] * 8 + [1, 2]))
    return header + rng.sample(body, len(body))


def _random_landing_tables(rng: Random) -> dict[str, list[dict]]:
    notifications = []
    manifest_rows = []
    vcf_lines = []
    suffixes = [".somatic.vcf"] * 4 + [
        ".9% mix.somatic.vcf",
        ".SOMATIC.VCF",
        ".somatic.vcf.gz",
    ]
    for dir_path in (
        f"landing/{lab}/{batch}" for lab in ("a", "a+b", "[c]") for batch in BATCHES
    ):
        file_names = {
            name + rng.choice(suffixes) for name in rng.choices(SAMPLE_IDS, k=7)
        }
        contents = {
            name: _random_vcf_lines(rng)
            for name in sorted(file_names)
            if rng.random() < 0.9
        }
        for name, lines in contents.items():
            vcf_lines += make_vcf_line_rows(lines, name, dir_path)
        for row_no in range(1, rng.choice([1, 12, 20, 20])):
            manifest_rows.append(
                {"dir_path": dir_path, "row_no": row_no, **_random_manifest_cells(rng)}
            )
        for name in (*contents, "sample_manifest.csv"):
            delay = timedelta(hours=rng.choice([0, 0, 24, 25, 300]))
            notification = {"dir_path": dir_path, "file_name": name}
            notification["size_bytes"] = sum(map(len, contents.get(name, ["header"])))
            notification["arrived_at"] = datetime(2026, 9, 26, 23, 30) + delay
            notifications += [notification] * rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])
    return {
        "landing_files": notifications,
        "manifest_rows": manifest_rows,
        "vcf_lines": vcf_lines,
    }


def _random_run_calls(rng: Random, run: dict) -> list[dict]:
    alleles = [
        change.split(">")
        for change in "C>T C>T C>T C>T G>T A>A T>G c>t CA> C>A".split()
    ]
    mutations = {
        (
            rng.choice(["chr1"] * 8 + ["1", ""]),
            rng.choice(POSITIONS),
            *rng.choice(alleles),
        )
        for _ in range(rng.choice([2, 15, 60, 150]))
    }
    values = CALL_VALUES | ({"vaf": [nan, inf, 0.5]} if rng.random() < 0.05 else {})
    return [
        {
            **run,
            **dict(zip(("chrom", "pos", "ref", "alt"), mutation)),
            **_random_row(rng, values),
        }
        for mutation in sorted(mutations)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six tables with shuffled rows. Only the keys are guaranteed to be valid."""
    rng = Random(seed)
    sample_ids = [*SAMPLE_IDS, *(f"T-{n}" for n in range(12))]
    runs = rng.sample([sample(*run) for run in product(sample_ids, [*BATCHES, ""])], 50)
    csv_texts = [
        "",
        BYTE_ORDER_MARK,
        "\r\n\n",
        '""',
        *(_random_upload_text(rng) for _ in range(20)),
    ]
    tables = {
        **_random_landing_tables(rng),
        "samples": [{**run, **_random_row(rng, SAMPLE_VALUES)} for run in runs[:42]],
        "variants": [call for run in runs[6:] for call in _random_run_calls(rng, run)],
        "manifest_uploads": [
            {
                "dir_path": f"up/{n}",
                "arrived_at": datetime(2026, 8, 1 + n % 5),
                "csv_text": text,
            }
            for n, text in enumerate(csv_texts)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
