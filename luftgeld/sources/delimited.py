"""Delimited text landed as binary cells, one file per row, read by header name."""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


# Only LF and CRLF end a record.  While a file is parsed, this stands for any
# other CR; decoded text never holds it.
_LONE_CR, _CR_MARK = re.compile("\r(?!\n)"), "\ud800"


def latin1(content: bytes) -> str:
    return content.decode("latin-1")


def utf8(content: bytes) -> str:
    return content.decode("utf-8", "replace")


def json_string_or_latin1(content: bytes) -> str:
    """The text of a JSON string, or else the content as Latin-1 text."""
    try:
        value = json.loads(content.decode("utf-8"))
    except ValueError:
        value = None
    return value if isinstance(value, str) else latin1(content)


def landed_records(
    files: DataFrame,
    file_id: str,
    required: list[str],
    optional: tuple[str, ...] = (),
    sep: str = ",",
    text: Callable[[bytes], str] = utf8,
) -> DataFrame:
    """One row per record after the header of each file, with text cells.

    Columns: the file's id, ``row_no`` from 1, ``n_surplus`` cells beyond the
    header, ``missing`` and the named columns.  Empty and absent cells are
    null, blank lines do not count.  A file without a required column gives a
    single row with these columns listed in ``missing`` and no ``row_no``, and so
    does one without content."""
    names = [*required, *optional]
    schema = T.StructType(
        [T.StructField(file_id, T.LongType()), T.StructField("row_no", T.IntegerType()), T.StructField("n_surplus", T.IntegerType())]
        + [T.StructField(name, T.StringType()) for name in ["missing", *names]]
    )

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for key, content in zip(batch[file_id], batch["content"]):
                lines = io.StringIO(_LONE_CR.sub(_CR_MARK, text(bytes(content or b""))), newline="")
                rows = ([cell.replace(_CR_MARK, "\r") for cell in row] for row in csv.reader(lines, delimiter=sep) if row)
                header = next(rows, [])
                if missing := [name for name in required if name not in header]:
                    yield pd.DataFrame([[key, None, None, ", ".join(missing)] + [None] * len(names)], columns=schema.names)
                    continue
                places = [header.index(name) if name in header else sys.maxsize for name in names]
                out = [
                    [key, n, max(0, len(row) - len(header)), None, *[(row[p] or None) if p < len(row) else None for p in places]]
                    for n, row in enumerate(rows, 1)
                ]
                yield pd.DataFrame(out, columns=schema.names)

    return files.select(file_id, "content").mapInPandas(records, schema)
