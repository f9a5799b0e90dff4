"""Jobs over a folder of Parquet tables (``<name>.parquet``), each returning a DataFrame.

Each job reads its tables from ``tables_dir``, composes operators, and persists what later
jobs must see unchanged (row ids, splits, models) under the session's checkpoint folder.
"""
