"""zonal: k-means zone analytics on Spark DataFrames.

The package fits reproducible k-means models (Lloyd's algorithm with rounded
means and a per-coordinate settling rule) to whole tables or to every group of
a table at once, assigns rows and new points to their nearest centroid, and
profiles the clusters by size, frequency, density and success rate.

Sub-packages:

* ``functions`` - column expressions (rounding, finiteness, distances).
* ``sources``   - table readers, CSV ingest with quarantine, model storage.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end analyses over the shot log and the ticket feed.
* ``streaming`` - Structured Streaming versions of the running analyses.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
