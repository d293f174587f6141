"""Lookup tables from lines of CSV text."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, functions as F

from visitcast import schemas
from visitcast.sources.archive import field_count

SCHEMAS = {"korea_dept": schemas.KOREA_DEPT, "signgu": schemas.SIGNGU, "tourist_spot": schemas.TOURIST_SPOT}


class UnreadableLookup(ValueError):
    """A lookup file is missing or its header does not fit the table."""


def read_lookup(lines: DataFrame, name: str) -> DataFrame:
    """Table ``name`` from the lines of ``<name>.csv`` (``file_name``,
    ``line_no``, ``line``).

    Line 1 names the columns, in any order; a byte-order mark before it does
    not count.  Quotes enclose a field, an empty field is NULL and missing
    fields at a line's end are too; all other text stays as it is.  A field
    too many, or a number that is none, fails the job that reads the table.
    """
    own = lines.where(F.col("file_name") == f"{name}.csv")
    head = own.where(F.col("line_no") == 1).select("line").first()
    columns = next(csv.reader([head["line"].lstrip("\ufeff")]), []) if head else []
    wanted = {f.name: f.dataType for f in SCHEMAS[name].fields}
    if sorted(columns) != sorted(wanted):
        raise UnreadableLookup(f"{name}.csv has the columns {columns}, not {list(wanted)}")
    fields = F.from_csv("line", ", ".join(f"{c} string" for c in columns), {"quote": '"', "escape": '"'})
    found = own.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "line_no", (field_count(F.col("line")) > len(columns)).alias("wide"), fields.alias("f"))

    def typed(column: str):
        text = F.when(F.col(f"f.{column}") != "", F.col(f"f.{column}"))
        value = text.try_cast(wanted[column])
        broken = F.col("wide") | (text.isNotNull() & value.isNull())
        return F.when(broken, F.raise_error(F.format_string(f"{name}.csv, line %d: {column} can't be read", "line_no"))) \
            .otherwise(value).alias(column)

    return found.select(*map(typed, wanted))
