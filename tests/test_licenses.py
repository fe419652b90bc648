"""CSV ingest: reference SQL, type-inference rules and dense ids."""

from __future__ import annotations

import os

import pytest
from geoweave.plans import licenses as lic


HEADER = "A,B"


def exports_frame(spark, records):
    rows = [(1, 0, HEADER)] + [(1, i + 1, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "export_id long, record_no long, record string")


def test_quoting_blank_and_ragged_records(spark):
    df = exports_frame(spark, ['x,"a,""b"""', '"",', "", "only", 'p,"line\nbreak"', "1,2,3"])
    parsed = {r["record_no"]: (r["a"], r["b"]) for r in lic.parse_records(df, ["a", "b"]).collect()}
    assert parsed == {1: ("x", 'a,"b"'), 2: (None, None), 5: ("p", "line\nbreak")}
    ragged = {(r["record_no"], r["field_count"]) for r in lic.ragged_rows(df).collect()}
    assert ragged == {(4, 1), (6, 3)}


TYPE_CASES = [
    (["Y", "no", "TRUE"], "boolean"),
    (["y", ""], "string"),
    (["0", "1"], "integer"),
    (["1,234", "-5", ""], "integer"),
    (["02134", "60601"], "float"),
    (["1.5", "1e3"], "float"),
    (["2015-03-01 10:30:00"], "datetime"),
    (["2015-03-01 10:30:00", "2015-03-02 00:00:00"], "date"),
    (["2015-03-01", "3/2/2015"], "date"),
    (["10:30"], "string"),
    (["9999-12-31"], "string"),
    (["", ""], "integer"),
]


@pytest.mark.parametrize("values,expected", TYPE_CASES)
def test_inferred_type_rules(spark, values, expected):
    recs = [f"k{i},{v}" for i, v in enumerate(values)]
    types = {r["column_name"]: r["inferred_type"] for r in lic.infer_types(exports_frame(spark, recs), ["a", "b"]).collect()}
    assert types["b"] == expected


def test_column_with_no_rows_is_boolean(spark):
    types = lic.infer_types(exports_frame(spark, []), ["a", "b"]).collect()
    assert {r["inferred_type"] for r in types} == {"boolean"}


def license_records(export_id: int, records: list[dict]) -> list[tuple]:
    """CSV records of one export; columns that a record doesn't name are empty."""
    rows = [",".join(lic.LICENSE_COLUMNS)] + [",".join(str(r.get(c, "")) for c in lic.LICENSE_COLUMNS) for r in records]
    return [(export_id, i, row) for i, row in enumerate(rows)]


def test_tables_are_typed_and_a_bad_export_fails_alone(spark, scratch_dir):
    target, schema = f"{scratch_dir}/keyed-licenses", "export_id long, record_no long, record string"
    load = lambda *exports: lic.load_exports(spark.createDataFrame([r for e in exports for r in e], schema), target, key="license_id")
    first = [{"license_id": 7, "ward": "4.5", "is_active": "Y", "city": "Lakeport"}, {"license_id": 8, "ward": "3", "is_active": "n"}]
    other = [{"license_id": "A1", "ward": "3", "is_active": "1", "issue_date": "3/1/2019"}]
    load(license_records(1, first), license_records(2, other), license_records(3, first))
    types = {i: dict(spark.read.parquet(f"{target}/export_id={i}").dtypes) for i in (1, 2)}
    assert [types[1][c] for c in ("license_id", "ward", "is_active")] == ["bigint", "double", "boolean"]
    assert [types[2][c] for c in ("license_id", "ward", "is_active", "issue_date")] == ["string", "bigint", "bigint", "date"]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/export_id=1").select("id", "license_id", "ward", "is_active").orderBy("id").collect()] == [(1, 7, 4.5, True), (2, 8, 3.0, False)]

    # Export 1 comes again with a repeated key, export 2 with other types; export 3 doesn't come.
    back = load(license_records(1, first + first), license_records(2, first[:1]))
    assert [tuple(r) for r in spark.read.parquet(f"{target}/_key_violations").orderBy("license_id").collect()] == [(1, "7", 2), (1, "8", 2)]
    assert {(r.export_id, r.id) for r in back.collect()} == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)}
    assert dict(spark.read.parquet(f"{target}/export_id=2").dtypes)["license_id"] == "bigint"


def test_many_exports_are_written_to_few_files(spark, scratch_dir):
    """Each table lies in a file or two, however many tasks and exports there are; all records are made up."""
    target = f"{scratch_dir}/many-licenses"
    rows = [r for e in range(30) for r in license_records(e, [{"license_id": i, "city": "Lakeport"} for i in range(60)])]
    loaded = lic.load_exports(spark.createDataFrame(rows, "export_id long, record_no long, record string"), target)
    assert loaded.count() == 30 * 60
    files = [f for folder, _, names in os.walk(target) if "export_id=" in folder for f in names if f.endswith(".parquet")]
    assert 30 <= len(files) <= 30 + int(spark.conf.get("spark.sql.shuffle.partitions"))
