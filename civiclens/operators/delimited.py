"""CSV files held as whole texts, read by column name.

Fields may be quoted and then hold commas, line breaks and doubled quotes, so a text can't be cut at
its line breaks. One regular expression finds whole records and another one the fields of a record.
All repeats in them are possessive: a match never steps back, whatever the length of a field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a quoted start, to its closing quote or the end of the text, then plain text
_QUOTED = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+'
_FIELD = _QUOTED + r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD = rf"(?!\r?\n|\z)(?:{_FIELD},)*+{_FIELD}"


def split_records(text: Column) -> Column:
    """The records of a CSV text, header included; empty lines and a byte order mark are left out."""
    return F.regexp_extract_all(F.regexp_replace(text, "^\ufeff", ""), F.lit(_RECORD), F.lit(0))


def split_fields(record: Column) -> Column:
    """The fields of one record, as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+)"), F.lit(1))


def field_text(field: Column) -> Column:
    """A field's text without its quotes; null if it is empty."""
    inside = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.nullif(F.when(field.startswith('"'), inside).otherwise(field), F.lit(""))


def read_delimited(files: DataFrame, content: str, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per record after the header of each text in ``content``.

    ``columns`` gives for each output column the header names it may have, the preferred first. The
    other columns of ``files`` stay, and ``record_no`` counts a file's records from 0. Text is not
    trimmed. Empty fields, fields missing at a record's end and absent columns are null; surplus
    fields are ignored. Null, empty and header-only texts give no rows.
    """
    kept = [c for c in files.columns if c != content]
    split = files.select(*kept, split_records(F.col(content)).alias("_records"))
    header = F.transform(split_fields(F.get("_records", F.lit(0))), field_text)
    place = {out: F.coalesce(*[F.nullif(F.array_position("_header", F.lit(n)), F.lit(0)) for n in names])
             for out, names in columns.items()}
    rows = (split.withColumn("_header", header)
            .withColumn("_place", F.struct(*[p.cast("int").alias(c) for c, p in place.items()]))
            .select(*kept, "_place",
                    F.posexplode(F.slice("_records", 2, F.size("_records"))).alias("record_no", "_record"))
            .withColumn("_fields", split_fields(F.col("_record"))))
    return rows.select(*kept, F.col("record_no").cast("long").alias("record_no"), *[
        field_text(F.get("_fields", F.col("_place")[c] - 1)).alias(c) for c in columns])
