"""Landed CSV files with differing headers read back to the same rows."""

import csv
import io
import os
import random

from pyspark.sql import functions as F

from starloom.sources.csv_files import read_landed_csv
from starloom.spec import SALE_COLUMNS


def write_csv(path, header, rows, bom=False):
    with open(path, "w", newline="", encoding="utf-8-sig" if bom else "utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r[c] for c in header])


def test_round_trip_with_shuffled_and_short_headers(spark, data_dir, scratch, tmp_path):
    src = spark.read.parquet(f"{data_dir}/sf0.001/sale_rows.parquet")
    files = sorted(r[0] for r in src.select("source_file").distinct().collect())
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    expected = []
    for n, name in enumerate(files):
        rows = [r.asDict() for r in src.where(F.col("source_file") == name).orderBy("line_no").collect()]
        if n == 0:
            # A made-up row: quoted comma, doubled quote, newline and Cyrillic text.
            rows.append(dict(rows[0], id="999", product_description='Мяч, "big"\nsecond line'))
        header = list(SALE_COLUMNS)
        if n % 3 == 1:
            header = list(reversed(header))
        if n % 3 == 2:
            header.remove("pet_category")
        write_csv(os.path.join(folder, name), header, rows, bom=(n % 2 == 1))
        for i, r in enumerate(rows, start=1):
            expected.append((name, i, *[(r[c] or "") if c in header else None for c in SALE_COLUMNS]))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a sales file\n")
    got = read_landed_csv(spark, folder, scratch, glob="*.csv")
    got_rows = sorted(tuple(r) for r in got.select("source_file", "line_no", *SALE_COLUMNS).collect())
    # Both sort by file and line; a column that the header lacks is NULL.
    assert got_rows == sorted(expected)


def read_texts(spark, folder, work, texts):
    """The rows read from made-up file texts, as (file, line, id, product_name, store_name)."""
    os.makedirs(folder)
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    got = read_landed_csv(spark, str(folder), work, glob="*.csv", columns=["id", "product_name", "store_name"])
    return sorted(map(tuple, got.collect()))


def test_headers_and_line_ends(spark, scratch, tmp_path):
    texts = {"a.csv": '\r\n\nid,product_name\r\n1,"x\r"\r\n\r\n2\r\n3,\r\n',  # empty lines first; a quoted cell that ends in CR
             "b.csv": '\ufeff"id","made\nup",store_name\n4,"a ""b""\n,c""",d"e\n',  # a line break in a header cell
             "c.csv": "id", "d.csv": ""}
    assert read_texts(spark, tmp_path / "in", scratch, texts) == [
        ("a.csv", 1, "1", "x\r", None), ("a.csv", 2, "2", None, None), ("a.csv", 3, "3", "", None), ("b.csv", 1, "4", None, 'd"e')]


def test_a_file_in_many_blocks_gives_the_rows_of_one(spark, scratch, tmp_path):
    rng = random.Random(8)
    cell = ["a", "", '"x\ny"', '"\n\n"', '""""', '"q"",""\n""r"', 'in"ch', "Мяч", "\\", '"' + "long\n" * 60 + '"']
    rows = [[str(i), rng.choice(cell), rng.choice(cell)] for i in range(400)]
    text = "id,product_name,store_name\n" + "".join(",".join(r) + rng.choice(["\n", "\n\n"]) for r in rows)
    expected = [("a.csv", i + 1, *next(csv.reader(io.StringIO(",".join(r), newline="")))) for i, r in enumerate(rows)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(len(text.encode()) // 40))
        assert read_texts(spark, tmp_path / "in", scratch, {"a.csv": text}) == expected
        assert spark.read.parquet(f"{scratch}/blocks").count() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
