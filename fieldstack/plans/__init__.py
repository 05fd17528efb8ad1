"""Jobs over a warehouse folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one Parquet dataset per table. Jobs that write take
an output folder as well; without one they only return the result.
"""
