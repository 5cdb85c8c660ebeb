"""Jobs over a data folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the parquet tables (``post_feed.parquet``,
``place_list.parquet``, ...). Jobs are lazy; nothing runs until an action.
"""
