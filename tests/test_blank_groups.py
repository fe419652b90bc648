"""Groups without any address still have their row."""

from geoweave.plans.licenses import header_slugs


def test_empty_header_name_stays_empty(spark):
    exports = spark.createDataFrame([(1, 0, 'ZIP  Code,,"",Fee Paid ($)')], "export_id long, record_no long, record string")
    assert [tuple(r)[1:] for r in header_slugs(exports).orderBy("position").collect()] == [(0, "ZIP  Code", "zip_code"), (1, "", ""), (2, "", ""), (3, "Fee Paid ($)", "fee_paid")]
