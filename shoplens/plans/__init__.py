"""Ready-to-run jobs: each takes a SparkSession and the folder of input tables.

The functions here read the raw tables (``log_lines``, ``db_changes``,
``search_requests``, ``provinces``, ``dict_terms``) from the given folder,
apply the operators, and return a DataFrame. Parameters such as the day or
the keyword are keyword arguments with example defaults inside the data's
28-day span; pass your own for real use.
"""
