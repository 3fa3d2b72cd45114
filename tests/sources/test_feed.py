import gzip
import random
from datetime import date

import pytest

from clientela.sources.feed import Feed
from tests.comparison import assert_same_rows, rows

SCHEMA = "file_date date, a string, b string"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path), "NOTES", ("a", "b"))


def write_gzip_file(root, path, text):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(gzip.compress(text.encode()))


def test_round_trip_preserves_special_characters(feed, frame):
    # Generate random text from characters that commonly break delimited file parsing.
    rng, alphabet = random.Random(1), ' \t\r\n"|\\#0ñ😀\ufeff'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(2000)]
    input_rows = [(MONDAY, a, b) for a, b in zip(texts[::2], texts[1::2], strict=True)]
    input_rows += [
        (TUESDAY, None, None),
        (TUESDAY, None, None),
        (TUESDAY, "007", "x" * 100_000),
    ]
    feed.deliver(frame(input_rows, SCHEMA))
    expected = [(day, a or None, b or None) for day, a, b in input_rows]
    assert_same_rows(feed.read([MONDAY, TUESDAY]).drop("file_path").collect(), expected)


def test_large_daily_batch_is_split_into_multiple_files(feed, frame, tmp_path):
    feed.deliver(
        frame([(MONDAY, str(i), "x") for i in range(10)], SCHEMA), rows_per_file=4
    )
    assert len(list(tmp_path.glob("20260302/*/NOTES_20260302.txt.gz"))) == 3
    assert feed.read([MONDAY]).count() == 10


def test_reads_only_files_matching_directory_date_and_requested_dates(feed, tmp_path):
    write_gzip_file(
        tmp_path,
        "20260302/first/NOTES_20260302.txt.gz",
        '000|"two\nlines, ""quoted"""\n|""\n',
    )
    write_gzip_file(tmp_path, "20260302/first/NOTES_20260301.txt.gz", "misfiled|\n")
    write_gzip_file(tmp_path, "20260303/any/NOTES_20260303.txt.gz", "other|day\n")
    write_gzip_file(tmp_path, "20260304/any/NOTES_20260301.txt.gz", "misfiled|\n")
    assert rows(feed.read([MONDAY]), "a", "b") == [
        (None, None),
        ("000", 'two\nlines, "quoted"'),
    ]
    assert feed.delivered_dates() == [MONDAY, TUESDAY]


def test_missing_date_returns_empty_dataframe(feed):
    empty_df = feed.read([MONDAY])
    assert empty_df.columns == ["file_date", "a", "b", "file_path"]
    assert empty_df.isEmpty() and not feed.has_file(MONDAY)


def test_reads_crlf_line_endings(spark, tmp_path):
    write_gzip_file(
        tmp_path,
        "20260302/first/NOTES_20260302.txt.gz",
        'a|plain\r\nb|"quoted"\r\nc|\r\n',
    )
    feed = Feed(spark, str(tmp_path), "NOTES", ("a", "b"), line_end="\r\n")
    assert rows(feed.read([MONDAY]), "a", "b") == [
        ("a", "plain"),
        ("b", "quoted"),
        ("c", None),
    ]
