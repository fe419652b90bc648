"""Reports over the geocoding request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import normalize_address, sql_normalize_address
from geoweave.plans.messy import top_addresses


def collapse_retries(requests: DataFrame) -> DataFrame:
    """One row per request id; copies are identical, so any copy's values serve."""
    return (requests.groupBy("request_id")
            .agg(F.max("received_at").alias("received_at"), F.max("logged_at").alias("logged_at"),
                 F.max("client").alias("client"), F.max("address").alias("address"),
                 F.count(F.lit(1)).alias("copies")))


def unique_requests(requests: DataFrame) -> DataFrame:
    """Drop retry copies; partial aggregation removes most copies map-side."""
    return requests.dropDuplicates(["request_id"])


def hot_request_addresses(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses requested most often, each request counted once."""
    grouped = (unique_requests(requests)
               .select(normalize_address("address").alias("normalized_address"), "client")
               .where(F.col("normalized_address") != "")
               .groupBy("normalized_address")
               .agg(F.count(F.lit(1)).alias("request_count"),
                    F.countDistinct("client").alias("client_count")))
    return top_addresses(grouped, "normalized_address", "request_count", n).select(
        "rank", "normalized_address", "request_count", "client_count")


def approx_distinct_by_client(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised addresses per client.

    Retry copies repeat an address already counted, so no de-duplication is
    needed before the sketch.
    """
    return (requests
            .select("client", normalize_address("address").alias("a"))
            .groupBy("client")
            .agg(F.approx_count_distinct(F.nullif("a", F.lit("")), rsd).cast("double").alias("approx_distinct")))


COLLAPSED_REQUESTS_SQL = """
SELECT request_id, max(received_at) AS received_at, max(logged_at) AS logged_at,
       max(client) AS client, max(address) AS address, count(*) AS copies
FROM geocode_requests GROUP BY request_id
"""

HOT_REQUEST_ADDRESSES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, client, address FROM geocode_requests),
g AS (
  SELECT a AS normalized_address, count(DISTINCT request_id) AS request_count,
         count(DISTINCT client) AS client_count
  FROM (SELECT request_id, client, {sql_normalize_address('address')} AS a FROM r)
  WHERE a <> '' GROUP BY a)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, normalized_address) AS INTEGER) AS rank,
       normalized_address, request_count, client_count
FROM g ORDER BY request_count DESC, normalized_address LIMIT 20
"""
