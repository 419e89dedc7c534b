"""Streaming jobs that incrementally update tables as files arrive.

The jobs accept arbitrarily late data, since a download may contain a century of history. A watermark would drop such
rows, and without one Spark's state store would grow unbounded, so all state lives in the jobs' tables. These are
partitioned by time; a micro-batch reads only the affected partitions and usually just appends files to them.

Each job processes the available data and returns its table. A rerun in the same workspace picks up only new files.
The trigger configuration, ``pace``, can also keep a job running continuously.
"""
