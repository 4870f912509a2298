"""ARFF attribute files as lines (``line_id, file, line``), from a table or from the files themselves.

Each file has a header (``%`` comments, ``@relation``, ``@attribute`` lines
with ``numeric`` or ``{nominal,values}`` types, keywords in any case) and then
``@data`` lines of comma-separated values in declared order, ``?`` for a
missing value, values possibly quoted.

``arff_schema`` turns every header into a table (one row per attribute).
The header is metadata, a few dozen lines per file, so ``ArffTable`` collects
it to build typed columns; data lines are parsed on the executors by each
file's own header, which travels as one broadcast row per file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.sources.text_lines import read_numbered_text

ARFF_LINES_SCHEMA = "line_id bigint, file string, line string"
MISSING = "?"
# Largest table of files (one row each) sent to every task.
FILES_BROADCAST_LIMIT = 1_000_000

_ATTRIBUTE = r"(?i)^\s*@attribute\s+('[^']*'|\"[^\"]*\"|\S+)\s+(.*?)\s*$"
_RELATION = r"(?i)^\s*@relation\s+(.*?)\s*$"


def read_arff_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARFF_LINES_SCHEMA).parquet(path)


def read_arff_text(spark: SparkSession, path: str) -> DataFrame:
    """The same columns from a folder of ``.arff`` text files."""
    return read_numbered_text(spark, path).select("line_id", "file", "line")


def unquote(value: Column) -> Column:
    """Trim spaces, then strip one pair of matching single or double quotes."""
    t = F.trim(value)
    return F.regexp_replace(t, r"^'(.*)'$|^\"(.*)\"$", "$1$2")


def _data_starts(lines: DataFrame) -> DataFrame:
    """``file, _data_start``, one row per file, broadcast so that no file's lines meet in one task."""
    starts = runtime.pin(
        lines.filter(F.lower(F.trim("line")).startswith("@data")).groupBy("file").agg(F.min("line_id").alias("_data_start"))
    )
    return runtime.maybe_broadcast(starts, starts.count(), FILES_BROADCAST_LIMIT)


def data_lines(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """Lines after their file's ``@data`` that are neither empty nor comments."""
    text = F.trim("line")
    return lines.join(starts, "file").filter(
        (F.col("line_id") > F.col("_data_start")) & (text != "") & ~text.startswith("%")
    ).drop("_data_start")


def arff_schema(lines: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """``file, position, name, kind, domain, relation`` for every header."""
    header = lines.join(_data_starts(lines) if starts is None else starts, "file").filter(
        F.col("line_id") < F.col("_data_start")
    )
    relation = header.select(
        "file", F.regexp_extract("line", _RELATION, 1).alias("relation")
    ).filter(F.col("relation") != "").groupBy("file").agg(F.first("relation").alias("relation"))
    attrs = header.filter(F.col("line").rlike(_ATTRIBUTE)).select(
        "file", "line_id",
        unquote(F.regexp_extract("line", _ATTRIBUTE, 1)).alias("name"),
        F.regexp_extract("line", _ATTRIBUTE, 2).alias("_type"),
    )
    nominal = F.col("_type").startswith("{")
    inner = F.regexp_extract("_type", r"^\{(.*)\}$", 1)
    attrs = attrs.select(
        "file", "line_id", "name",
        F.when(nominal, F.lit("nominal")).otherwise(F.lit("numeric")).alias("kind"),
        F.when(nominal, F.transform(F.split(inner, ","), unquote)).alias("domain"),
    )
    order = Window.partitionBy("file").orderBy("line_id")
    return attrs.withColumn("position", (F.row_number().over(order) - 1).cast("int")).join(
        relation, "file", "left"
    ).select("file", "position", "name", "kind", "domain", "relation")


@dataclass(frozen=True)
class Attribute:
    name: str
    kind: str
    domain: tuple[str, ...] | None


@dataclass
class ArffTable:
    """Typed data rows of one or more ARFF files, with their attributes.

    ``rows`` has ``line_id, file`` and one column per attribute (numeric as
    double, nominal as string, missing as NULL); ``invalid`` holds the data
    lines that do not fit their file's header.
    """

    rows: DataFrame
    invalid: DataFrame
    attributes: list[Attribute]
    class_name: str
    by_file: dict[str, list[Attribute]] = field(default_factory=dict)

    @property
    def numeric(self) -> list[str]:
        return [a.name for a in self.attributes if a.kind == "numeric" and a.name != self.class_name]

    @property
    def nominal(self) -> list[Attribute]:
        return [a for a in self.attributes if a.kind == "nominal" and a.name != self.class_name]

    @property
    def classes(self) -> tuple[str, ...]:
        return next(a.domain for a in self.attributes if a.name == self.class_name) or ()


_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def line_pattern(attrs: list[Attribute]) -> str:
    """Regular expression of a valid data line: one field per attribute, in order.

    A field is ``?`` or a number (numeric) or a declared value (nominal),
    optionally in single or double quotes, with spaces around it.
    """
    fields = []
    for a in attrs:
        if a.kind == "numeric":
            value = _NUMBER
        else:
            value = "|".join(f"\\Q{v}\\E" for v in (a.domain or ())) or "(?!)"
        value = f"(?:\\?|{value})"
        fields.append(f" *(?:{value}|'{value}'|\"{value}\") *")
    return "^" + ",".join(fields) + r"\z"


def load_arff(lines: DataFrame, class_index: int = -1) -> ArffTable:
    """Parse data lines of every file in ``lines`` by that file's own header."""
    starts = _data_starts(lines)
    header_rows = arff_schema(lines, starts).orderBy("file", "position").collect()
    by_file: dict[str, list[Attribute]] = {}
    for r in header_rows:
        by_file.setdefault(r["file"], []).append(
            Attribute(r["name"], r["kind"], tuple(r["domain"]) if r["domain"] is not None else None)
        )
    if not by_file:
        raise ValueError("no ARFF header found")
    names: list[str] = []
    kinds: dict[str, str] = {}
    for attrs in by_file.values():
        for a in attrs:
            if a.name not in kinds:
                names.append(a.name)
                kinds[a.name] = a.kind
    first = next(iter(by_file.values()))
    class_name = first[class_index].name
    attributes = [next(a for attrs in by_file.values() for a in attrs if a.name == n) for n in names]

    spark = lines.sparkSession
    header = spark.createDataFrame(
        [
            (f, [next((k for k, a in enumerate(attrs) if a.name == n), None) for n in names])
            for f, attrs in by_file.items()
        ],
        "file string, _places array<int>",
    )
    data = data_lines(lines, starts)
    # Each file's data-line grammar is one regular expression built from its
    # header; fields are then cut by regular expressions over the whole line,
    # so parsing runs in generated code rather than per field.
    ok = F.lit(False)
    for f, attrs in by_file.items():
        ok = F.when(F.col("file") == f, F.col("line").rlike(line_pattern(attrs))).otherwise(ok)
    cleaned = F.regexp_replace(F.trim(F.col("line")), " *, *", ",")
    cleaned = F.regexp_replace(cleaned, "(^|,)'([^']*)'(?=,|$)", "$1$2")
    cleaned = F.regexp_replace(cleaned, '(^|,)"([^"]*)"(?=,|$)', "$1$2")
    data = data.join(F.broadcast(header), "file").withColumn("_fields", F.split(cleaned, ","))
    data = data.withColumn("_ok", F.coalesce(ok, F.lit(False)))

    def value_of(k: int, name: str) -> Column:
        place = F.get("_places", F.lit(k))
        return F.get("_numbers", place) if kinds[name] == "numeric" else F.nullif(F.get("_fields", place), F.lit(MISSING))

    # All numbers are cast in one go: code for each column apart grows too long for the JVM to compile.
    rows = data.filter(F.col("_ok")).withColumn("_numbers", F.col("_fields").try_cast("array<double>"))
    rows = rows.select("line_id", "file", *[value_of(k, n).alias(n) for k, n in enumerate(names)])
    invalid = data.filter(~F.col("_ok")).select("line_id", "file", "line")
    return ArffTable(rows=rows, invalid=invalid, attributes=attributes, class_name=class_name, by_file=by_file)


def _checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``_attributes`` (of their file's header), ``_fields`` and ``reason``, null where they fit.

    The header joins each line as one row of its file, so any number of files
    with different attributes is checked in one pass.
    """
    starts = _data_starts(lines)
    headers = runtime.pin(arff_schema(lines, starts).groupBy("file").agg(
        F.sort_array(F.collect_list(F.struct("position", "name", "kind", "domain"))).alias("_attributes")
    ))
    headers = runtime.maybe_broadcast(headers, headers.count(), FILES_BROADCAST_LIMIT)
    fields = F.transform(F.split("line", ",", -1), lambda f: unquote(F.regexp_replace(f, "^ +| +$", "")))

    def fits(attribute: Column, value: Column) -> Column:
        number = value.rlike(rf"^{_NUMBER}\z")
        declared = F.coalesce(F.array_contains(attribute["domain"], value), F.lit(False))
        return (value == MISSING) | F.when(attribute["kind"] == "numeric", number).otherwise(declared)

    checked = data_lines(lines, starts).join(headers, "file", "left").withColumn("_fields", fields)
    wrong = F.filter(F.zip_with("_attributes", "_fields", lambda a, f: F.when(~fits(a, f), a["position"] + 1)), F.isnotnull)
    reason = (
        F.when(F.col("_attributes").isNull(), F.lit("file declares no attribute"))
        .when(F.size("_fields") < F.size("_attributes"), F.lit("too few fields"))
        .when(F.size("_fields") > F.size("_attributes"), F.lit("too many fields"))
        .when(F.size(wrong) > 0, F.concat(F.lit("value does not fit attribute "), F.array_join(wrong.cast("array<string>"), ", ")))
    )
    return checked.withColumn("reason", reason)


def misfit_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file, line, reason``: data lines that do not fit their own file's header."""
    return _checked_lines(lines).select("line_id", "file", "line", "reason").filter(F.col("reason").isNotNull())


def labelled_values(lines: DataFrame, class_name: str = "class") -> tuple[DataFrame, DataFrame]:
    """Rows of any number of files with different headers, and the lines that fit none.

    The rows have ``file, line_id, class`` and ``values``, an array of ``attribute,
    kind, value`` (as text) without missing ones.  Rows of an unknown class are left out.
    """
    checked = _checked_lines(lines)
    cells = F.zip_with("_attributes", "_fields", lambda a, f: F.struct(
        a["name"].alias("attribute"), a["kind"].alias("kind"), F.when(f != MISSING, f).alias("value")
    ))
    rows = checked.filter("reason is null").withColumn("_cells", F.filter(cells, lambda c: c["value"].isNotNull()))
    label = F.get(F.filter("_cells", lambda c: c["attribute"] == class_name), F.lit(0))["value"]
    rows = rows.select(
        "file", "line_id", label.alias("class"), F.filter("_cells", lambda c: c["attribute"] != class_name).alias("values")
    )
    invalid = checked.filter("reason is not null").select("file", "line_id", "line", "reason")
    return rows.filter(F.col("class").isNotNull()), invalid
