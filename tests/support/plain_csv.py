"""Reference manifest parser built on Python's ``csv`` module, used to verify the Spark parser."""

import csv
import io
from itertools import zip_longest

from oncoloom.schema import MANIFEST_COLUMNS


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse CSV text into header and data records, skipping empty lines."""
    text_without_bom = text.encode().decode("utf-8-sig")
    return [
        cells
        for cells in csv.reader(io.StringIO(text_without_bom, newline=""))
        if cells
    ]


def expected_manifest_rows(uploads: list[dict]) -> list[dict]:
    """Return the manifest rows expected from parsing the uploads."""
    rows = []
    for upload in uploads:
        header, *records = parse_csv_records(upload["csv_text"]) or [[]]
        for row_no, cells in enumerate(records, start=1):
            cells_by_column = dict(zip_longest(header, cells, fillvalue=""))
            manifest_fields = {
                name: cells_by_column.get(name, "") for name in MANIFEST_COLUMNS
            }
            rows.append(
                {"dir_path": upload["dir_path"], "row_no": row_no, **manifest_fields}
            )
    return rows
