"""Jobs and queries, grouped by subject area. Each takes a session and an input folder and returns a DataFrame.

Jobs that write also take an ``output`` folder, which defaults to a new scratch folder.
"""
