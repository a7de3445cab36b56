"""The CSV export and sheet readers round-trip awkward files exactly."""

from __future__ import annotations

import csv

from leadflow.sources.engagements import read_engagement_csv, read_post_links_csv

# Made-up export lines with commas, doubled quotes, line breaks, emoji,
# leading spaces, null tokens and look-alikes that must stay text.
LINES = [
    {"sourceUserId": "5", "name": "Ann, Lee", "occupation": 'Says "hi"\nand more', "profileLink": "p/ann",
     "degree": "1st", "reactionType": "Like", "postUrl": "u1", "companyName": "", "companyUrl": "NA",
     "followersCount": "N/A"},
    {"sourceUserId": "", "name": "Nan", "occupation": " NA", "profileLink": "p/nan", "degree": "none",
     "reactionType": "Celebrate", "postUrl": "u2", "companyName": "Z 🚀 Co", "companyUrl": "c/z",
     "followersCount": "1,059 followers"},
    {"sourceUserId": "7", "name": "null", "occupation": "", "profileLink": "", "degree": "3rd+",
     "reactionType": "None", "postUrl": "u1", "companyName": "nan", "companyUrl": "#N/A",
     "followersCount": "<NA>"},
]
COLUMNS = ["sourceUserId", "name", "occupation", "profileLink", "degree", "reactionType", "postUrl",
           "companyName", "companyUrl", "followersCount", "extra"]


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.DictWriter(fh, fieldnames=COLUMNS, quoting=csv.QUOTE_MINIMAL)
        w.writeheader()
        for r in rows:
            w.writerow({**r, "extra": "ignored"})


def test_export_csv_round_trip(spark, scratch):
    from leadflow.schemas import NULL_TOKENS

    path = f"{scratch}/export.csv"
    write_csv(path, LINES)
    df = read_engagement_csv(spark, path, export_id=42)
    got = sorted(df.collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in got] == [1, 2, 3]
    assert all(r.export_id == 42 for r in got)
    for line, row in zip(LINES, got):
        for col in COLUMNS[:-1]:
            raw = line[col]
            expected = None if raw in NULL_TOKENS else raw
            if col == "sourceUserId" and expected is not None:
                expected = int(expected)
            assert getattr(row, col) == expected, col
    assert "extra" not in df.columns


def test_sheet_csv_first_line_is_data(spark, scratch):
    path = f"{scratch}/sheet.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerows([["link", "post", "id"], ["u1", "Launch, v2", "1"], ["u2", "", ""], ["", "", ""]])
    got = [tuple(r) for r in read_post_links_csv(spark, path).orderBy("sheet_row").collect()]
    assert got == [(0, "link", "post", "id"), (1, "u1", "Launch, v2", "1"), (2, "u2", "", ""), (3, "", "", "")]
