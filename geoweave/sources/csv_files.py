"""Headed CSV files read with Spark's CSV source, every field as text.

Quoted fields may hold commas, doubled quotes and newlines, so files are
read with ``multiLine`` (a multi-line file is one split; parallelism is
across files).  Empty and quoted-empty fields both read as null.  Column
names are the slugified headers; a collision between slugs is an error.
Spark's own type inference is not used: it accepts values the inference
rules reject, so types are inferred afterwards from the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.text import slugify


def read_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    raw = (spark.read.option("header", "true").option("multiLine", "true").option("sep", sep)
           .option("quote", '"').option("escape", '"').option("encoding", encoding)
           .option("inferSchema", "false").option("mode", "PERMISSIVE").csv(path))
    names = [r[0] for r in spark.createDataFrame([(c,) for c in raw.columns], "h string")
             .select(slugify("h")).collect()]
    if len(set(names)) != len(names):
        raise ValueError(f"header slugs collide: {names}")
    return raw.toDF(*names).select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in names])
