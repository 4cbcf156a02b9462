"""Reading a delimited file whose delimiter and encoding are not known.

Spreadsheets save CSV with ',' or ';' and as UTF-8 or Latin-1. Each
delimiter is tried on the header; the first that gives the expected columns is
used (quoted line breaks allowed). A file with bytes anywhere that are no UTF-8
is read as Latin-1.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIMITERS = (",", ";", "\t")
ENCODINGS = ("UTF-8", "ISO-8859-1")


def read_delimited(spark: SparkSession, path: str, expected: list[str]) -> DataFrame:
    for encoding in ENCODINGS:
        for sep in DELIMITERS:
            reader = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
                      .option("multiLine", "true").option("escape", '"'))
            header = [c.strip().lstrip("﻿") for c in reader.csv(path).columns]
            if all(e in header for e in expected):
                df = reader.csv(path)
                undecoded = reduce(or_, [F.coalesce(F.col(f"`{c}`").contains("\ufffd"), F.lit(False)) for c in df.columns])
                if encoding != ENCODINGS[-1] and not df.where(undecoded).isEmpty():
                    break
                return df.toDF(*[c.strip().lstrip("﻿") for c in df.columns])
    raise ValueError(f"{path}: no delimiter/encoding gives the columns {expected}")
