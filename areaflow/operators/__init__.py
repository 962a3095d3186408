"""DataFrame-to-DataFrame operators.  Each takes column names and parameters as
arguments and returns a lazy DataFrame, so they chain with ``df.transform``."""
