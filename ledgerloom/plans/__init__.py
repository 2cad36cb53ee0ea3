"""Ready-made jobs over an archive.

Each is a function of the session and the archive's folder that returns its result. Those that write
tables also take ``out_dir``, by default a new folder in the cluster's shared folder. Ingest jobs put
input that they cannot use in a ``quarantine`` table there, with the reason.

Streaming jobs carry on where they stopped when they are given the same ``out_dir`` again. They take
the archive in as many increments as its size calls for, and in at least ``min_increments``.
"""
