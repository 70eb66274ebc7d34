"""Records of landed files that many tasks read, against Python's csv module."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.sources.csv_lines import read_landed_records


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "300")
    yield
    spark.conf.set(name, before)


def parsed(spark, folder):
    fields = F.from_csv("record", "a string, b string, c string", {"escape": '"', "quote": '"'})
    rows = read_landed_records(spark, str(folder)).select(F.col("file_path"), fields.alias("f")).select("file_path", "f.*").collect()
    return sorted((r.file_path.rsplit("/", 1)[1], r.a or "", r.b or "", r.c or "") for r in rows)


def test_records_across_blocks_equal_the_csv_module(spark, small_blocks, tmp_path):
    # Texts made up for the test: quotes, separators and newlines in any mixture.
    draw, want = random.Random(3), []
    for n in range(6):
        rows = [["".join(draw.choices('ab",\n', [5, 5, 2, 2, 1 + n], k=draw.randrange(12))).strip() for _ in "abc"] for _ in range(150)]
        rows[40][1] = "long\n" * 200 + "end"
        rows = [["x" + a, b, c] for a, b, c in rows]
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows([["a", "b", "c"], *rows])
        (tmp_path / f"{n}.csv").write_text(text.getvalue())
        want += [(f"{n}.csv", *r) for r in rows]
    assert parsed(spark, tmp_path) == sorted(want)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20


def test_odd_files(spark, small_blocks, tmp_path):
    # Deliberately damaged texts made up for the test.
    (tmp_path / "inner.csv").write_text('a,b,c\nx"1,2,3\n\ny,"2\n",3\n')
    (tmp_path / "open.csv").write_text('a,b,c\n1,2,3\n4,"5,6\n' + "7,8,9\n" * 100)
    (tmp_path / "header.csv").write_text("a,b,c\n")
    (tmp_path / "empty.csv").write_text("")
    rows = parsed(spark, tmp_path)
    assert [r[1:] for r in rows if r[0] == "inner.csv"] == [('x"1', "2", "3"), ("y", "2\n", "3")]
    assert len([r for r in rows if r[0] == "open.csv"]) == 102 and {r[0] for r in rows} == {"inner.csv", "open.csv"}
