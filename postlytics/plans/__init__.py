"""Named jobs: each takes a session and a data folder and returns a DataFrame.

A job reads the tables it needs from the folder (``<name>.parquet``), runs
the operators and returns the result lazily; sink jobs write to a fresh folder
under the session's checkpoint directory and return what they read back.
"""
