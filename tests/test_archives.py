"""Archive unpacking into raw extract lines, on archives the test writes."""

import os
import zipfile

from adrsignal.sources.archives import member_quarter, read_archive_lines


def test_member_quarter():
    assert member_quarter("ascii/DEMO25Q1.txt") == "2025Q1"
    assert member_quarter("DRUG24q4_07.TXT") == "2024Q4"
    assert member_quarter("README.pdf") is None


def test_archives_unpack_to_lines(spark, tmp_dir):
    # Made-up extract lines: a header, a CRLF-terminated line, accented
    # Latin-1 bytes and an empty last line.
    demo = b"primaryid$caseid$age\r\n1$1$40\r\n2$2$\xe9t\xe9\n\n"
    drug = b"primaryid$caseid$drugname$\n1$1$ZORVEX$\n"
    with zipfile.ZipFile(os.path.join(tmp_dir, "q1.zip"), "w") as archive:
        archive.writestr("ASCII/", b"")
        archive.writestr("ASCII/DEMO25Q1.txt", demo)
        archive.writestr("ASCII/DRUG25Q1.TXT", drug)
        archive.writestr("Readme.pdf", b"%PDF made up")
        archive.writestr("FAQs.doc", b"made up")
    with zipfile.ZipFile(os.path.join(tmp_dir, "q2.zip"), "w") as archive:
        archive.writestr("REAC25Q2.txt", b"primaryid$caseid$pt\n" + b"1$1$Nausea\n" * 5)
    got = read_archive_lines(spark, tmp_dir, batch_lines=2).collect()
    rows = sorted((r.quarter, r.file_name, r.line_no, bytes(r.raw)) for r in got)
    assert rows == sorted(
        [("2025Q1", "DEMO25Q1.txt", 1, b"primaryid$caseid$age"),
         ("2025Q1", "DEMO25Q1.txt", 2, b"1$1$40"),
         ("2025Q1", "DEMO25Q1.txt", 3, b"2$2$\xe9t\xe9"),
         ("2025Q1", "DEMO25Q1.txt", 4, b""),
         ("2025Q1", "DRUG25Q1.TXT", 1, b"primaryid$caseid$drugname$"),
         ("2025Q1", "DRUG25Q1.TXT", 2, b"1$1$ZORVEX$"),
         ("2025Q2", "REAC25Q2.txt", 1, b"primaryid$caseid$pt")]
        + [("2025Q2", "REAC25Q2.txt", i, b"1$1$Nausea") for i in range(2, 7)])
