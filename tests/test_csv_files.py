"""Exported and written CSV files, read back as bytes and as tables."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import types as T

from claimsieve.sources.csv_files import export_csv, load_csv, write_dataset
from claimsieve.sources.landing import parse_lines

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("b", T.StringType())])
ROWS = [('x; "y"', 1, "two\nlines"), (None, None, ""), ('a"b, c', -2, "é")]


def test_export_quotes_text_and_leaves_nulls_empty(spark, tmp_path):
    export_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), f"{tmp_path}/out")
    text = "".join(p.read_text() for p in Path(f"{tmp_path}/out").glob("part-*"))
    assert text == 'a;n;b\n"x; ""y""";1;"two\nlines"\n;;""\n"a""b, c";-2;"é"\n'
    export_csv(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert "".join(p.read_text() for p in Path(f"{tmp_path}/none").glob("part-*")) == "a;n;b\n"


def test_written_tables_read_back_unchanged(spark, tmp_path):
    rows = ROWS + [("  spaced\t", 3, "back\\slash\r\nline\\"), ("", None, None), ("\\N", 5, '"'), ("\n\n,\",\n", 6, '""\n')]
    write_dataset({"t": spark.createDataFrame(rows, SCHEMA)}, str(tmp_path))
    assert {tuple(r) for r in load_csv(spark, f"{tmp_path}/t.csv", SCHEMA).collect()} == set(rows)


def test_a_file_is_read_in_parts_that_may_begin_inside_quotes(spark, tmp_path):
    r = random.Random(5)
    pieces = ["a", '"', ",", "\n", "\n", '",', ',"', "\\N", " ", "é"]
    rows = [("".join(r.choices(pieces, k=r.randint(0, 12))), n, "".join(r.choices(pieces, k=r.choice([3, 90])))) for n in range(400)]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    Path(f"{tmp_path}/t.csv").write_text("a,n,b\n" + "".join(f"{quoted(a)},{n},{quoted(b)}\n" for a, n, b in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert spark.read.text(f"{tmp_path}/t.csv").rdd.getNumPartitions() > 20
        found = load_csv(spark, f"{tmp_path}/t.csv", SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found), key=lambda row: row[1]) == rows


def test_quotes_inside_unquoted_text_are_text(spark, tmp_path):
    Path(f"{tmp_path}/t.csv").write_text('a,n,b\n5" tube,1,"x"\n\n"\\N",2\n')
    assert {tuple(r) for r in load_csv(spark, f"{tmp_path}/t.csv", SCHEMA).collect()} == {('5" tube', 1, "x"), ("\\N", 2, None)}


def test_long_quoted_field_and_load_time_in_any_zone(spark):
    # A made-up landed line.
    long = "x" * 200_000
    line = f'7,f.csv,2026-03-08 02:30:00,C1,P1,PR1,M1,2026-01-01,"{long}",1,2.5,Paid'
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        landed = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string").selectExpr(
            "*", "timestamp_ntz'2026-03-09 00:00:00' as received_at"
        )
        row = parse_lines(landed).selectExpr("valid", "cast(loaded_at as string) as at", "length(icd10_code) as n").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (True, "2026-03-08 02:30:00", 200_000)
