"""The named jobs of the warehouse.

Each module holds pure transforms (DataFrame in, DataFrame out, parameters as
keyword arguments) and ``run_*`` entry points that read a folder of tables.
"""
