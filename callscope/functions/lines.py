"""Column expressions that take raw export lines apart.

Two readings of a line exist and both are needed:

* the CSV reading, with double-quote quoting, used by the strict 18-column
  reader (a comma inside quotes stays in its field);
* the token reading of the typed-record parse, which splits at every comma
  regardless of quotes and then drops one enclosing pair of double quotes
  from each token.

All checks are built-in expressions, so they run inside whole-stage code
generation on the executors; nothing here calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.schema import EXPORT_COLUMNS

DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Zero-padded shapes; the parse below then rejects impossible calendar values.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Name of the struct field that receives a line the CSV tokenizer cannot map
# onto the 18 columns.
CORRUPT_FIELD = "_corrupt_line"
_CSV_DDL = ", ".join(f"`{c}` STRING" for c in EXPORT_COLUMNS) + f", `{CORRUPT_FIELD}` STRING"
_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "sep": ",", "quote": '"'}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_tokens(line: Column | str) -> Column:
    """Split at every comma, ignoring quotes; trailing empty tokens are kept."""
    return F.split(_c(line), ",", -1)


def unquote(token: Column) -> Column:
    """Remove one enclosing pair of double quotes; a lone quote or inner quotes stay."""
    quoted = (F.length(token) >= 2) & token.startswith('"') & token.endswith('"')
    return F.when(quoted, F.substring(token, F.lit(2), F.length(token) - 2)).otherwise(token)


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` (0-based), unquoted; NULL when the line is shorter."""
    return unquote(F.get(tokens, index))


def parse_date_text(text: Column) -> Column:
    """A zero-padded, real ``yyyy-MM-dd`` date, else NULL."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, DATE_PATTERN))


def parse_timestamp_text(text: Column) -> Column:
    """A zero-padded, real ``yyyy-MM-dd HH:mm:ss`` time in the session zone (UTC), else NULL."""
    return F.when(text.rlike(_TIMESTAMP_SHAPE), F.try_to_timestamp(text, F.lit(TIMESTAMP_PATTERN)))


def parse_integer_text(text: Column) -> Column:
    """A 64-bit integer with optional surrounding white space and sign; NULL otherwise.

    Spark's string-to-long cast trims surrounding white space, takes an
    optional sign and ASCII digits only, and gives NULL (as ``try_cast``) on
    anything else or on overflow.  Leading zeros vanish, so ``0990...`` and
    ``+990...`` give the same value.
    """
    return text.try_cast("long")


def integer_token_ok(text: Column) -> Column:
    """True when a number token is empty (meaning NULL) or an integer that fits in 64 bits."""
    return (text == "") | parse_integer_text(text).isNotNull()


def typed_from_tokens(toks: Column) -> Column:
    """The typed call record from a line's tokens (see :func:`line_tokens`), with a validity flag.

    Returns a struct of ``date, dateTime, component, abonentA, abonentB,
    parse_ok``.  ``parse_ok`` is false when the line has fewer than 14
    tokens, token 0 is not a date, token 1 is not a timestamp, or token 7 or
    13 is non-empty and not an integer.
    """
    day, ts, comp = token(toks, 0), token(toks, 1), token(toks, 6)
    a_num, b_num = token(toks, 7), token(toks, 13)
    date = parse_date_text(day)
    date_time = parse_timestamp_text(ts)
    ok = (
        (F.size(toks) >= 14)
        & date.isNotNull()
        & date_time.isNotNull()
        & integer_token_ok(a_num)
        & integer_token_ok(b_num)
    )
    return F.struct(
        date.alias("date"),
        date_time.alias("dateTime"),
        comp.alias("component"),
        F.when(a_num != "", parse_integer_text(a_num)).alias("abonentA"),
        F.when(b_num != "", parse_integer_text(b_num)).alias("abonentB"),
        F.coalesce(ok, F.lit(False)).alias("parse_ok"),
    )


def typed_fields(line: Column | str) -> Column:
    """:func:`typed_from_tokens` applied to a raw line."""
    return typed_from_tokens(line_tokens(line))


def csv_fields(line: Column | str) -> Column:
    """Tokenize a line as headerless CSV into the 18 export columns, all text.

    Empty fields, quoted or not, become NULL.  A line that does not have
    exactly 18 fields keeps its text in ``_corrupt_line``.
    """
    return F.from_csv(_c(line), _CSV_DDL, _CSV_OPTIONS)


def csv_record_from(rec: Column) -> Column:
    """Type the output of :func:`csv_fields` with the fixed export schema, with a validity flag.

    Returns a struct of the 18 typed export columns plus ``csv_ok``: the line
    has exactly 18 fields, and a non-empty date or timestamp field is a
    zero-padded real value.  Empty lines are the caller's to skip.
    """
    day_text, ts_text = rec["date_"], rec["dateTime"]
    day = parse_date_text(day_text)
    ts = parse_timestamp_text(ts_text)
    ok = (
        rec[CORRUPT_FIELD].isNull()
        & (day_text.isNull() | day.isNotNull())
        & (ts_text.isNull() | ts.isNotNull())
    )
    fields = [day.alias("date_"), ts.alias("dateTime")]
    fields += [rec[c].alias(c) for c in EXPORT_COLUMNS[2:]]
    return F.struct(*fields, F.coalesce(ok, F.lit(False)).alias("csv_ok"))


def csv_record(line: Column | str) -> Column:
    """:func:`csv_record_from` applied to a raw line."""
    return csv_record_from(csv_fields(line))


def evaluate_once(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` so that each is computed once per row.

    The columns are produced by inlining a one-element array of structs.
    Catalyst does not push a filter on generated columns below the generator
    or copy the generator's expressions into that filter, so an expensive
    parse (CSV tokenizing, splitting) runs once per line even when the
    checks built on it are used both in a filter and in the output.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def fail_unless(ok: Column, message: str) -> Column:
    """A filter condition that is true for good rows and aborts the job on the first bad one.

    Used as a ``where`` condition, it cannot be pruned away, so the check runs
    even when later steps read none of the checked columns.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def file_date(export_file: Column | str) -> Column:
    """The date written as 8 digits ``YYYYMMDD`` after the first underscore of a file name."""
    digits = F.regexp_extract(_c(export_file), r"^[^_]*_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def switch_of(export_file: Column | str) -> Column:
    """The switch number ``NNNNN`` of a file name ``swNNNNN_YYYYMMDD.csv``."""
    digits = F.regexp_extract(_c(export_file), r"^sw([0-9]+)_", 1)
    return F.when(digits != "", digits.try_cast("long"))
