"""Partner analytics for a restaurant booking marketplace, built on Spark DataFrames.

The package rolls bookings, influencer posts, web traffic, public ratings and reviews up to one row per
restaurant, scores and labels each restaurant, trains a segment classifier with MLlib, and serves ranked
action lists, portfolio summaries and data profiles.

Layout:

* ``sources``   -- declared table schemas, scans, optional inputs and publishing sinks
* ``functions`` -- column expressions (lenient number parsing, slugs, similarity, scaling)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks, one module per business area
* ``plans``     -- end-to-end jobs that read the raw tables of a folder and return a result
* ``streaming`` -- incremental and streaming variants with durable progress
"""

__version__ = "0.1.0"
