"""sparkmine: exploration, clustering, market-basket mining and recommendation on Spark.

The library is a set of plain functions over DataFrames:

* ``sparkmine.sources``   - readers for the raw exports and sinks for results
* ``sparkmine.functions`` - column expressions (lenient casts, date parsing, CSV and JSON codecs)
* ``sparkmine.operators`` - reusable data operations (counts, baskets, rules, k-means, ALS, sketches)
* ``sparkmine.streaming`` - the review feed: publishing, decoding, segmenting and progress
* ``sparkmine.plans``     - the end-to-end jobs, each a function of ``(spark, root)`` over a folder of tables
"""

__version__ = "0.1.0"
