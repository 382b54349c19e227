"""Operators that prepare a corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Unless stated otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row gets a result, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- other columns are ignored or passed through, and output columns replace any of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its own tasks.
"""
