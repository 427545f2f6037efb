"""Streaming jobs that process source table files as they arrive.

Late-arriving sales must always be counted, so these jobs use no watermarks. Without watermarks, Spark's
state store would grow without bound, so state is kept in Parquet tables instead, partitioned so that each
micro-batch reads and rewrites only the partitions it affects.

Each job processes the available files and then stops; rerun it with the same ``root`` to resume. If
``poll`` is set, it keeps running and checks for new files at that interval.
"""
