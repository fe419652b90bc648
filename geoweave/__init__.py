"""geoweave: address geocoding and record linkage as Spark jobs.

The package links messy address records (CSV exports, building footprints,
request logs) to a canonical gazetteer of address points.  Every step is a
DataFrame transformation so that Catalyst plans it and executors run it:

* ``sources``   read raw inputs: parquet tables, CSV records, DBF and
                shapefiles inside ZIP archives, JSON record lists.
* ``functions`` column expressions: address normalisation and composition,
                header slugs, address components, geometry arithmetic.
* ``operators`` reusable relational building blocks: type inference,
                surrogate keys, key checks, blocking, candidate search,
                scoring, top-n, link write-back, label handling.
* ``plans``     end-to-end jobs built from the operators, one per task a
                data team runs (build the gazetteer, load exports, link,
                geocode, train).
* ``streaming`` Structured Streaming jobs over the request log.
"""

__version__ = "0.1.0"
