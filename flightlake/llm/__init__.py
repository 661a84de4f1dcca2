"""Text operators for preparing language-model training corpora.

Every operator takes DataFrames and returns a DataFrame.  Words are runs of
characters other than the six ASCII white-space characters; nothing else in the
library depends on this subpackage.
"""
