"""Jobs over a folder of landed tables: each function takes (spark, source_dir).

``source_dir`` holds one Parquet dataset per table, named ``<table>.parquet``.
"""
