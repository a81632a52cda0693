"""Readers for landing files and raw tables.

Each file format has a ``decode`` function that parses a column of file contents into each file's
``headers`` and ``records``. Null headers mean that the file is unreadable.
"""

import pyarrow as pa

DECODED_FILE_TYPE = pa.struct(
    [("headers", pa.list_(pa.string())), ("records", pa.list_(pa.list_(pa.string())))]
)
