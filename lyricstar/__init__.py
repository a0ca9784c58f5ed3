"""lyricstar: an incremental star-schema warehouse built from Spark DataFrame operators.

The library ingests delimited and zipped feeds, keeps an append-only history of
every feed, normalizes entities under stable surrogate keys, derives change
feeds, applies those changes to a star schema (in batch or with Structured
Streaming) and checks key integrity.  The worked application is word-frequency
analysis of song lyrics by artist and genre.

Sub-packages:

* ``functions``  column expressions (cleaning, case folding, count parsing)
* ``sources``    feed readers and writers (delimited text, zip, canonical CSV)
* ``operators``  generic DataFrame operators (history, upsert, keys, changes,
                 integrity checks)
* ``plans``      the lyrics warehouse assembled from the operators, its batch
                 runner and the dashboard queries
* ``streaming``  Structured Streaming drivers for the same stages
"""

__version__ = "0.1.0"
