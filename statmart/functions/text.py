"""Text parsing expressions: CSV fields of a landed line and typed cells.

A landed line is split into fields with one regular expression: a field is either a
double-quoted string, where a doubled quote stands for one quote, or a run of
characters without a comma. Splitting, unquoting and validating all run as built-in
expressions, so a file of any size parses in parallel without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One CSV field after a comma (group 1 is the field). Quantifiers are possessive, so that a
#: field of any length matches without recursion.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

#: Optionally signed digits: the only accepted spelling of an identifier.
ID_PATTERN = r"^[+-]?[0-9]+$"

#: A decimal with at most three places.
DECIMAL3_PATTERN = r"^[+-]?([0-9]+([.][0-9]{0,3})?|[.][0-9]{1,3})$"


#: A real number, or NaN. Casts alone would also take spellings such as '12d' and '0x1p3'.
REAL_PATTERN = r"^\s*(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN])\s*$"


def csv_fields(line: Column | str) -> Column:
    """array<string> of the raw (still quoted) fields of a CSV line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_csv_field(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; an empty field is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def well_formed_csv(line: Column, fields: Column) -> Column:
    """True when the extracted fields, joined back with commas, give the whole line.

    Text between a closing quote and the next comma would otherwise be skipped silently.
    """
    return F.array_join(fields, ",") == line


def parse_typed(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a text cell; NULL when it does not parse.

    Identifiers accept signed digits and whole-number spellings such as '25.0'; reals
    accept any number (including NaN); decimals are cast with their declared scale.
    """
    if isinstance(dtype, T.LongType):
        as_dec = text.try_cast(T.DecimalType(38, 6))
        whole = as_dec == F.floor(as_dec)
        return F.when(whole, as_dec.try_cast(T.LongType()))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(REAL_PATTERN), text.try_cast(dtype))
    return text.try_cast(dtype)


def type_code(dtype: T.DataType) -> str:
    """Short name of a landed column's type, used to validate all fields in one pass."""
    if isinstance(dtype, T.LongType):
        return "id"
    if isinstance(dtype, T.DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.StringType):
        return "text"
    return dtype.simpleString()


def valid_landed_value(text: Column, code: Column | str) -> Column:
    """True when a non-empty landed CSV value is a valid spelling of its type code.

    Identifiers must be optionally signed digits ('12.0' and 'N/A' fail); decimals may
    have at most three places and must fit their precision; reals and timestamps must
    parse. Text always passes.
    """
    c = F.lit(code) if isinstance(code, str) else code
    checks = F.when(c == "text", F.lit(True)).when(
        c == "id", text.rlike(ID_PATTERN) & text.try_cast(T.LongType()).isNotNull())
    for precision in (6, 12):
        dtype = T.DecimalType(precision, 3)
        checks = checks.when(
            c == type_code(dtype), text.rlike(DECIMAL3_PATTERN) & text.try_cast(dtype).isNotNull())
    checks = checks.when(c == "double", text.rlike(REAL_PATTERN) & text.try_cast(T.DoubleType()).isNotNull())
    checks = checks.when(c == "timestamp_ntz", text.try_cast(T.TimestampNTZType()).isNotNull())
    return checks.otherwise(F.lit(False))


def landed_value(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a landed CSV field already known to be valid."""
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)
