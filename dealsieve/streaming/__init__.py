"""Streaming jobs, which read a table as a stream of files and keep a result table current.

Each takes a session, the input folder, an output folder and a `Pace`. By default it works through the files
that have arrived, stops, and returns its result table. Started again with the same output folder, it goes on
where it left off, and no row is lost or repeated however the last run ended.
"""
