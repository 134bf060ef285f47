"""Column expressions for parsing TSV lines.

Spark's CSV reader assumes one column order for the entire scan, but the order varies between feed
files. Lines are therefore split into arrays, and fields are selected by their position in each
file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted field and its trailing tab. Quoted fields may contain tabs and
# doubled quotes. Possessive quantifiers keep matching time linear on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^\t]*+)\t'

# Matches any number of complete fields followed by a field with an unclosed quote.
_OPEN_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^\t]*+\t)*+"(?:[^"]++|"")*+\z'


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain tab split."""
    quote_aware = F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, "\t"))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes.

    Backslashes denote bonds in SMILES, so they are not treated as escape characters.
    """
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def header_names(header: Column) -> Column:
    """Parse a header line into an ordered array of unquoted column names."""
    return F.transform(split_fields(header), unquote)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Other values, including 'NA' and whitespace, are preserved."""
    return F.nullif(text, F.lit(""))
