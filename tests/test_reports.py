"""Reports over the raw tables compared with their reference SQL in DuckDB."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from geoweave.operators import labels as lab


def test_training_file_holds_tuples_of_records(spark, scratch_dir):
    # Made-up pairs for the test, as other matching tools store them.
    text = ('{"match": [{"__value__": [{"complete_address": "1 a st "}, {"complete_address": "1 a st x il"}], "__class__": "tuple"}],'
            ' "distinct": []}')
    path = f"{scratch_dir}/tagged-pairs"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    pairs = lab.read_training_file(spark, path)
    assert [tuple(r) for r in pairs.collect()] == [("1 a st ", "1 a st x il", "match")]
    lab.write_training_file(pairs, path + "-again")
    assert json.loads(spark.read.text(path + "-again").first()["value"]) == json.loads(text)
    assert lab.read_training_file(spark, path + "-missing").count() == 0


def test_csv_files_read_like_records(spark, scratch_dir):
    import os
    from geoweave.plans import licenses as lic
    from geoweave.sources.csv_files import read_csv
    # Made-up license rows for the test, with quoting, an empty and a quoted-empty field.
    text = ('License ID,Street Name,Fee Paid ($)\n'
            '1,"OAK, PARK",10\n'
            '2,,"1,234.50"\n'
            '3,"",x\n')
    folder = os.path.join(scratch_dir, "csv-files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv(spark, folder)
    assert df.columns == ["license_id", "street_name", "fee_paid"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "OAK, PARK", "10"), ("2", None, "1,234.50"), ("3", None, "x")]
    recs = spark.createDataFrame([(1, i, line) for i, line in enumerate(text.strip().split("\n"))],
                                 "export_id long, record_no long, record string")
    parsed = lic.parse_records(recs, ["license_id", "street_name", "fee_paid"]).select(
        "license_id", "street_name", "fee_paid")
    assert sorted(tuple(r) for r in parsed.collect()) == rows


def test_training_file_takes_the_labels_of_one_more_round(spark, scratch_dir):
    """Made-up labels: one pair changes its mind, one is new, and texts hold quotes and line breaks."""
    schema = "label_id long, messy_address string, canonical_address string, label string, round int, labelled_at timestamp"
    at = datetime(2020, 1, 1)
    old = [(1, 'a "1"', "x\ny", "match", 1, at), (2, "b", "é", "distinct", 1, at)]
    new = [(3, "b", "é", "distinct", 2, at), (4, "b", "é", "match", 2, at), (5, "c", " c ", "distinct", 2, at)]
    first, second = f"{scratch_dir}/labels-1", f"{scratch_dir}/labels-2"
    lab.update_training_file(f"{scratch_dir}/no-labels", spark.createDataFrame(old, schema), first)
    lab.update_training_file(first, spark.createDataFrame(new, schema), second)
    got = sorted(tuple(r) for r in lab.read_training_file(spark, second).collect())
    assert got == [('a "1"', "x\ny", "match"), ("b", "é", "match"), ("c", " c ", "distinct")]
