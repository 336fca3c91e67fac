"""landfall: city, weather and flight-arrival tables on Spark.

The package turns raw encyclopedia pages, forecast replies and airport
arrival replies into typed tables (city, population, airports, weather,
flight), keeps them current with keyed upserts and stable ids, checks
their integrity, and answers demand questions such as "what weather will
each arriving flight land in?" with band and distance joins that scale.

Layout:

* ``schemas``     declared Spark schemas of every stored table and feed.
* ``sources``     stored-table access (versioned), raw feeds, request builders, fetch.
* ``functions``   column expressions: text cleanup, time parsing, geo distance.
* ``operators``   DataFrame -> DataFrame building blocks (joins, upserts, checks).
* ``plans``       query-level jobs of the form ``job(spark, root, ...) -> DataFrame``.
* ``streaming``   the same loads and monitors under Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# The Python stages (page reader, fetcher, stream state) ship their code to the
# executors by value, so they run even where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
