"""Report entry points that take ``(spark, data_dir)`` and read the shop tables from that directory.

Reports expressible in SQL have a DuckDB reference query in an adjacent ``*_SQL`` constant. These
queries favor clarity over scalability, and the tests validate the reports against them.
"""
