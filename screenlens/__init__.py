"""screenlens: film and television catalog analytics on Apache Spark.

The library reads the seven tables of a film and TV catalog export (titles,
ratings, localized names, credits, crews, episodes and people), cleans them,
profiles their quality and answers analytical questions about them.  Every
transform is a DataFrame function built from Spark's own operators, so the same
code runs on a laptop and on a cluster.

Layout:

* ``screenlens.sources``   -- table schemas, readers, the ``Catalog`` and sinks
* ``screenlens.functions`` -- column expressions shared by the queries
* ``screenlens.operators`` -- reusable DataFrame operators (top-k, skew-safe
  ranking, binning, density estimates)
* ``screenlens.plans``     -- cleaning transforms, analytical queries,
  profiles and batch jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
