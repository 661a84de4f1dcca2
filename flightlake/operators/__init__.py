"""DataFrame -> DataFrame operators.  Each composes with ``df.transform``."""
