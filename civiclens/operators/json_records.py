"""Records from JSON texts whose layout isn't known: lines, a list, one object, or a list in an object.

Spark's parser needs a schema and rewrites numbers (``1e3`` becomes ``1000.0``). Texts are therefore
marked first: strings get an ``s`` in front and numbers become strings as they are written. Everything
can then be read as text, which still shows what kind of value it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.operators.lookup import with_value

_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-])"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEXTS = "array<string>"
_BLANK = " \t\n\r\f\v\u0085\u00a0\u2028\u2029\ufeff"


def _marked(text: Column) -> Column:
    """JSON text with an ``s`` before the text of each string, and with numbers in quotes."""
    strings = F.regexp_replace(text, rf'(?s)"({_INSIDE})"', '"s$1"')
    return F.regexp_replace(strings, rf'(?s)\G((?:[^"0-9-]++|"{_INSIDE}")*+)({_NUMBER})', '$1"$2"')


def _is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value; null if it isn't JSON at all."""
    # the last item proves that the value ended with the text
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), _TEXTS, _STRICT)
    return F.get(items, F.lit(1)) == "end"


def _objects(value: Column) -> Column:
    """The records of one marked JSON value, each as marked text."""
    data = F.when(value.contains('"sdata"'), F.from_json(value, "sdata string", _STRICT)["sdata"])
    objects = lambda items: F.filter(F.from_json(items, _TEXTS, _STRICT), lambda x: x.startswith("{"))
    none = F.array().cast(_TEXTS)
    return with_value(data, lambda d: F.when(value.rlike(r"^\s*\["), objects(value))
                 .when(d.startswith("["), objects(d))
                 .when(value.rlike(r"^\s*\{"), F.array(value)).otherwise(none))


def read_json_records(files: DataFrame, content: str, fields: Sequence[str]) -> DataFrame:
    """One row per record of each text in ``content``, with the text of each of ``fields``.

    A text that is one JSON value is read whole; otherwise, if it starts with ``{``, each line is a
    value, and lines that aren't JSON are skipped. A list gives its objects, an object with a list
    under ``data`` gives those in it, and any other object is a record. Other texts, null and empty
    ones give no rows.

    The other columns of ``files`` stay, and ``record_no`` counts a file's records from 0. Strings are
    unescaped and not trimmed; numbers are as written. Absent fields, nulls, lists and objects are null.
    """
    kept = [c for c in files.columns if c != content]
    trimmed = files.select(*kept, F.trim(content, F.lit(_BLANK)).alias("_text"))
    whole = trimmed.withColumn("_whole", _is_json(F.col("_text")))
    values = (F.when(F.col("_whole"), F.array("_text"))
              .when(F.col("_text").startswith("{"), F.split("_text", r"\r?\n")))
    records = F.transform(values, lambda text: with_value(
        _marked(text), lambda value: F.when(_is_json(value), _objects(value))))
    found = (whole.select(*kept, F.posexplode(F.flatten(F.filter(records, lambda r: r.isNotNull())))
                          .alias("record_no", "_record"))
             .withColumn("_fields", F.from_json("_record", ", ".join(f"`s{f}` string" for f in fields), _STRICT)))
    plain = lambda value: F.when(~value.rlike(r"^[\[{]"), F.regexp_replace(value, "^s", ""))
    return found.select(*kept, F.col("record_no").cast("long").alias("record_no"),
                        *[plain(F.col("_fields")[f"s{f}"]).alias(f) for f in fields])
