"""Quote-aware splitting of CSV lines, for the ``quoted`` dialect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field that starts with a quote runs to its closing quote (or the line's end), a doubled
# quote inside being text, and on to the next comma; any other field ends at the next comma.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',({_QUOTED}"?[^,]*+|[^,]*+)'
_PARTS = rf'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def quoted_split(line: Column | str) -> Column:
    """Fields of each line under standard CSV quoting: a field enclosed in double quotes
    may hold commas, a doubled quote stands for one, an unclosed quote runs to the end.
    Fields may have any length."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, _PARTS, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _PARTS, 2))).otherwise(field)

    return F.transform(fields, unquoted)
