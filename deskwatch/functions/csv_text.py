"""Parse CSV records stored in a string column.

Spark's CSV reader expects one header per directory and does not expose row positions. Statement
and snapshot files each have their own header, and row order matters for statements.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.text import null_if_empty

# A quote is special only at the start of a field. An unclosed one consumes the rest of the record.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1),
        F.lit('""'),
        F.lit('"'),
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, dropping trailing newlines. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    split_fields = F.split(F.rtrim(record, F.lit("\r\n")), ",")
    fields = F.when(record.contains('"'), unquoted_fields).otherwise(split_fields)
    return F.transform(fields, null_if_empty)
