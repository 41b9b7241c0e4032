"""CSV payloads held in a table: one row per uploaded file with its bytes.

The upload endpoint's parsing, re-expressed as column expressions over a table of
payloads: decode as UTF-8 (invalid bytes become U+FFFD), split into lines at LF, CRLF or
CR (a final terminator adds no line), drop the first line of each payload, skip empty
lines, split the rest at every comma (the *plain* dialect: quotes are ordinary
characters) and bind the first 31 tokens to the survey columns by position.

A payload is one row, so decoding and splitting one file runs in one task; the lines it
yields are ordinary rows from there on. Very large inputs belong in a folder of files,
read by ``strata.sources.files``.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from strata.functions.csv_fields import quoted_split
from strata.functions.partitioning import spread
from strata.functions.text import strip
from strata.schema import N_FIELDS, SURVEY_COLUMNS

Parsed = namedtuple("Parsed", ["rows", "rejects"])

_LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(\r\n|\r|\n)\z"
_ONE_LINE = r"\A[^\r\n]*+(\r\n|\r|\n)?\z"
_BOM = "\ufeff"

# A line that isn't empty, with the line break before it, so never the first line. The group
# holds the comma that makes the line long enough for the survey columns.
_DATA_LINE = rf"[\r\n](?:(?:[^,\r\n]*+,){{{N_FIELDS - 2}}}+[^,\r\n]*+(,)[^\r\n]*+|[^\r\n]++)"


def decoded_text(content: Column, is_binary: bool = True) -> Column:
    """Payload as valid UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(content.cast("string")) if is_binary else content


def split_lines(text: Column) -> Column:
    """Lines of a text, terminators removed: empty text has no line, a lone line break is
    one empty line, and a final terminator adds no line."""
    body = F.regexp_replace(text, _FINAL_BREAK, "")
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, _LINE_BREAK, -1))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields: commas plus one, quotes ignored."""
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1).cast("int")


def _content_text(uploads: DataFrame, content: str) -> Column:
    return decoded_text(F.col(content), isinstance(uploads.schema[content].dataType, BinaryType))


def payload_lines(uploads: DataFrame, id_col: str = "upload_id", content: str = "content") -> DataFrame:
    """``(id, pos, line)`` for every line of every payload, header and empty lines
    included; ``pos`` counts from 0. A byte-order mark stays at the start of line 0."""
    uploads = spread(uploads)
    return uploads.select(id_col, F.posexplode(split_lines(_content_text(uploads, content))).alias("pos", "line")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove exactly the first line of each payload, whatever it holds."""
    return lines.where(F.col("pos") > 0)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the first that are not empty."""
    return drop_header(lines).where(F.col("line") != "")


def split_fields(lines: DataFrame, dialect: str = "plain") -> DataFrame:
    """Replace ``line`` by ``tokens`` (each stripped) and ``n_fields``.

    ``plain`` (the survey job's own rule) splits at every comma, quotes being ordinary
    characters; ``quoted`` reads standard CSV quoting. Empty tokens, trailing ones
    included, are kept as empty strings.
    """
    if dialect == "plain":
        raw = F.split(F.col("line"), ",", -1)
    elif dialect == "quoted":
        raw = quoted_split(F.col("line"))
    else:
        raise ValueError(f"unknown CSV dialect {dialect!r}")
    tokens = F.transform(raw, strip)
    return lines.withColumn("tokens", tokens).withColumn("n_fields", F.size("tokens").cast("int")).drop("line")


def bind_survey_columns(
    tokenized: DataFrame, descriptions: Mapping[str, str] | None = None, keep: tuple[str, ...] = ("upload_id", "pos")
) -> Parsed:
    """Bind tokens 1-31 to the survey columns by position; extra tokens are ignored.

    Lines with fewer than 31 tokens go to ``rejects`` (with their field count) instead of
    failing the job or vanishing. Each column carries its description as metadata.
    """
    descriptions = descriptions or {}
    cols = [
        F.col("tokens")[i].alias(name, metadata={"description": descriptions.get(name, "")})
        for i, name in enumerate(SURVEY_COLUMNS)
    ]
    long_enough = F.col("n_fields") >= N_FIELDS
    rows = tokenized.where(long_enough).select(*keep, *cols)
    rejects = tokenized.where(~long_enough).select(*keep, "n_fields")
    return Parsed(rows, rejects)


def all_lines_as_rows(uploads: DataFrame, dialect: str = "plain") -> DataFrame:
    """Every line of every upload bound to the survey columns, with ``_kept`` true for
    the lines the analysis keeps (after the first, not empty, at least 31 fields).

    Lines that are not kept carry whatever fields they have (missing ones null); they
    let a single pass over the payloads count lines as well as analyse rows.
    """
    tokenized = split_fields(payload_lines(uploads), dialect)
    kept = (F.col("pos") > 0) & (F.col("n_fields") >= N_FIELDS)
    cols = [F.get("tokens", i).alias(name) for i, name in enumerate(SURVEY_COLUMNS)]
    return tokenized.select("upload_id", "pos", *cols, kept.alias("_kept"))


def parse_payloads(uploads: DataFrame, descriptions: Mapping[str, str] | None = None, dialect: str = "plain") -> Parsed:
    """Survey rows of every upload as ``(upload_id, line_no, 31 fields)`` plus rejects.

    ``line_no`` counts every line from 1, header included. Rejects carry the raw line
    text and its field count.
    """
    lines = data_lines(payload_lines(uploads)).withColumn("line_no", F.col("pos") + 1).drop("pos")
    tokenized = split_fields(lines.withColumn("raw", F.col("line")), dialect)
    parsed = bind_survey_columns(tokenized, descriptions, keep=("upload_id", "line_no"))
    rejects = tokenized.where(F.col("n_fields") < N_FIELDS).select("upload_id", "line_no", "n_fields", F.col("raw").alias("line"))
    return Parsed(parsed.rows, rejects)


def input_status(uploads: DataFrame, id_col: str = "upload_id", content: str = "content") -> DataFrame:
    """``(upload_id, status, n_rows, n_short)`` per upload, computed row by row (no shuffle).

    ``empty``: no line; ``header_only``: one line (a lone line break is one empty line);
    ``ok`` otherwise. ``n_rows`` counts non-empty lines after the first, ``n_short`` those
    with fewer than 31 comma-separated fields; both are 0 unless the status is ``ok``.
    The lines are counted in one pass over the text, without being cut out of it.
    """
    uploads = spread(uploads)
    text = _content_text(uploads, content)
    commas = F.regexp_extract_all(text, F.lit(_DATA_LINE), F.lit(1))
    status = F.when(F.length(text) == 0, "empty").when(text.rlike(_ONE_LINE), "header_only").otherwise("ok")
    return uploads.select(
        id_col,
        status.alias("status"),
        F.size(commas).cast("bigint").alias("n_rows"),
        F.size(F.array_remove(commas, ",")).cast("bigint").alias("n_short"),
    )


def header_schema_check(uploads: DataFrame, expected: list[str], id_col: str = "upload_id") -> DataFrame:
    """Compare each upload's header line with the expected column names.

    The header (first line, a leading byte-order mark removed) is split at every comma
    and its names stripped. ``mismatches`` lists positions 1..max(31, n_fields) whose name
    differs or is missing; ``kind`` is ``exact``, ``case_only`` or ``other``.
    """
    uploads = spread(uploads)
    text = decoded_text(F.col("content"), isinstance(uploads.schema["content"].dataType, BinaryType))
    header = F.regexp_replace(F.regexp_extract(text, r"^([^\r\n]*)", 1), "^" + _BOM, "")
    names = F.transform(F.split(header, ",", -1), strip)
    want = F.array(*[F.lit(n) for n in expected])
    n_fields = F.size(names)
    positions = F.sequence(F.lit(1), F.greatest(F.lit(len(expected)), n_fields))

    def differs(i: Column, fold) -> Column:
        got, exp = F.try_element_at(names, i), F.try_element_at(want, i)
        return got.isNull() | exp.isNull() | (fold(got) != fold(exp))

    mismatches = F.filter(positions, lambda i: differs(i, lambda c: c))
    case_mismatches = F.filter(positions, lambda i: differs(i, F.lower))
    kind = F.when(F.size(mismatches) == 0, "exact").when(F.size(case_mismatches) == 0, "case_only").otherwise("other")
    return (
        uploads.where(F.length(text) > 0)
        .select(id_col, n_fields.cast("int").alias("n_fields"), kind.alias("kind"), mismatches.alias("mismatches"))
    )


def row_width_histogram(uploads: DataFrame) -> DataFrame:
    """``(upload_id, n_fields, n_lines)``: data lines per upload by comma-field count."""
    lines = data_lines(payload_lines(uploads))
    return lines.groupBy("upload_id", field_count(F.col("line")).alias("n_fields")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
