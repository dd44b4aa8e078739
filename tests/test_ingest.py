"""Raw lines, stored quarters and text hand-off; all rows are made up for the test."""

import os

from builders import DEMO, demo

from adrsignal.operators import clean
from adrsignal.sources import current_cases

LINES = "quarter string, file_name string, line_no long, raw binary"


def lines(spark, quarter, name, *texts):
    rows = [(quarter, name, i, bytearray(text.encode("latin-1"))) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, LINES)


def test_merged_versions_equal_the_latest_of_all_quarters(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "current")
    # Case 2 gets a newer version late, case 3 an older one, and case 4 is new.
    arrivals = [[demo(10, 1), demo(20, 2), demo(30, 3, fda="20240201")], [demo(21, 2, fda="20240301", q="2024Q2"), demo(29, 3, fda="20230101", q="2024Q2")],
                [demo(40, 4, q="2024Q3"), demo(40, 4, q="2024Q3")]]
    frames = [spark.createDataFrame(rows, DEMO) for rows in arrivals]
    for rows in frames + frames[1:2]:  # the second arrival is merged twice, as after a stop
        current = current_cases.merge_versions(spark, folder, rows, buckets=16)
    expected = clean.latest_case(frames[0].union(frames[1]).union(frames[2]))
    assert sorted(map(repr, current.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_a_merge_leaves_other_buckets_alone(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "current")
    files = lambda: {(bucket, name) for bucket in os.listdir(folder) if bucket.startswith("bucket=") for name in os.listdir(os.path.join(folder, bucket))}
    current_cases.merge_versions(spark, folder, spark.createDataFrame([demo(i, i) for i in range(60)], DEMO), buckets=16)
    before = files()
    current_cases.merge_versions(spark, folder, spark.createDataFrame([demo(100, 7, fda="20240601")], DEMO), buckets=16)
    assert len({bucket for bucket, _ in before - files()}) == 1 and len({bucket for bucket, _ in before}) > 8
    assert spark.read.parquet(folder).count() == 60
