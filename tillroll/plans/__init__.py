"""Jobs composed from the operators.

jobs         one function per named job over a folder of landed tables
etl          the end-to-end batch job
exports      the date-partitioned detail export
incremental  the exactly-once incremental job
quality      the warning-only statistical checks
"""
