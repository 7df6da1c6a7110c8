"""Tests that CSV records are numbered within their input partitions, without a full shuffle."""

from shelfmart.sources.csv_feed import read_csv_lines
from tests.support import values


def test_only_multiline_records_are_shuffled(
    spark, tmp_path, shuffled, configure, noise
):
    records = [f"{n},{noise(1000)}" for n in range(5000)]
    # One record spans several blocks of lines, and later blocks have no multiline records.
    records[1000] = 'x,"' + "a\n" * 2500 + '"'
    (tmp_path / "large.csv").write_text("\n".join(records))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "64k",
            "spark.sql.files.maxPartitionBytes": "300k",
        }
    )
    lines, shuffle_bytes = shuffled(
        lambda: values(read_csv_lines(spark, str(tmp_path)), "line_no", "line_text")
    )
    assert lines == list(enumerate(records, 1))
    assert shuffle_bytes < 1000 * len(records) / 10
