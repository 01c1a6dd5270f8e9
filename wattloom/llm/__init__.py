"""Text corpus preparation for language model training. Nothing else in the library imports this package.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Other columns do not affect the result unless
the operator documents otherwise. Columns added by an operator overwrite input columns of the same name.
"""
