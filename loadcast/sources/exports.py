"""Raw meter export lines of four dialects parsed into one long table of readings per meter.

Each line is parsed by built-in regular expressions and casts chosen by the line's folder, so the
parse is a per-row projection with no Python in the path. The dialects:

- ``halfhour/``: comma separated ``id,stamp,value``, long layout; ``Null`` marks a missing value,
  values may be padded with spaces and stamps carry fractional seconds.
- ``minute/``: semicolon separated, day-first ``d/m/yyyy;HH:MM:SS;value;...``, ``?`` for missing;
  one household per file (the meter is the file).
- ``watts/``: ``timestamp,power`` in watts, one home per file; its first data row is a junk reading.
- ``wide/``: semicolon separated with decimal commas; a quoted stamp, then one column per meter
  named in the file's header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.joins import checked_broadcast

#: Files whose headers are sent to every executor; each can name some hundred meters. The headers of more files are shuffled.
MAX_HEADERS = 20_000

STAMP = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?"
HALFHOUR = rf"^\s*([^,]+?)\s*,\s*{STAMP}\s*,\s*(Null|[-+]?\d*\.?\d+(?:[eE][-+]?\d+)?)\s*$"
MINUTE = r"^(\d{1,2})/(\d{1,2})/(\d{4});(\d{2}):(\d{2}):(\d{2});\s*(\?|[-+]?\d*\.?\d+)\s*(;.*)?$"
WATTS = rf"^{STAMP}\s*,\s*([-+]?\d*\.?\d+)\s*$"
WIDE = rf'^"{STAMP}"((;[^;]*)+)$'
DIALECTS = ("halfhour", "minute", "watts", "wide")
OUT = ("file_name", "line_no", "meter", "ts", "value")


def dialect(file_name: str = "file_name"):
    return F.regexp_extract(F.col(file_name), r"^([^/]+)/", 1)


def _groups(pattern: str):
    """Extractor of the numbered groups of ``pattern`` from the ``line`` column."""
    def group(i: int):
        return F.regexp_extract("line", pattern, i)
    return group


def _stamp(col):
    return col.try_cast("timestamp_ntz")


def _halfhour(lines: DataFrame) -> DataFrame:
    ok = lines.filter(F.col("line").rlike(HALFHOUR))
    g = _groups(HALFHOUR)
    raw = g(4)
    return ok.select("file_name", "line_no", g(1).alias("meter"), _stamp(g(2)).alias("ts"),
                     F.when(raw != "Null", raw.try_cast("double")).alias("value"))


def _minute(lines: DataFrame) -> DataFrame:
    ok = lines.filter(F.col("line").rlike(MINUTE))
    g = _groups(MINUTE)
    ts = F.try_make_timestamp_ntz(g(3).cast("int"), g(2).cast("int"), g(1).cast("int"), g(4).cast("int"),
                                  g(5).cast("int"), g(6).cast("int"))
    return ok.select("file_name", "line_no", F.col("file_name").alias("meter"), ts.alias("ts"),
                     F.when(g(7) != "?", g(7).try_cast("double")).alias("value"))


def _watts(lines: DataFrame) -> DataFrame:
    ok = lines.filter(F.col("line").rlike(WATTS) & (F.col("line_no") != 2))
    g = _groups(WATTS)
    return ok.select("file_name", "line_no", F.col("file_name").alias("meter"), _stamp(g(1)).alias("ts"),
                     (g(3).try_cast("double") / 1000.0).alias("value"))


def _wide(lines: DataFrame) -> DataFrame:
    header = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(F.slice(F.split("line", ";"), 2, F.size(F.split("line", ";"))),
                                 lambda x: F.trim(F.regexp_replace(x, '"', ""))).alias("_names"))
    data = lines.filter(F.col("line").rlike(WIDE) & (F.col("line_no") > 1))
    data = data.select("file_name", "line_no", _stamp(F.regexp_extract("line", WIDE, 1)).alias("ts"),
                       F.slice(F.split("line", ";"), 2, F.size(F.split("line", ";"))).alias("_vals"))
    j = data.join(checked_broadcast(header, MAX_HEADERS)[0], "file_name")
    x = j.select("file_name", "line_no", "ts", "_names", F.posexplode("_vals").alias("_i", "_v"))
    v = F.trim(F.regexp_replace("_v", ",", "."))
    return x.select("file_name", "line_no", F.get("_names", F.col("_i")).alias("meter"), "ts",
                    F.when(v != "", v.try_cast("double")).alias("value")).filter(F.col("meter").isNotNull())


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """One row per parsed source line and meter: ``file_name, line_no, meter, ts, value``."""
    d = dialect()
    parts = [_halfhour(lines.filter(d == "halfhour")), _minute(lines.filter(d == "minute")),
             _watts(lines.filter(d == "watts")), _wide(lines.filter(d == "wide"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*OUT)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that fail their dialect's pattern, or lie in an unknown folder.

    The junk first data row of ``watts`` files is dropped on purpose and not reported.
    """
    d = dialect()
    ln = F.col("line")
    ok = (F.when(d == "halfhour", ln.rlike(HALFHOUR)).when(d == "minute", ln.rlike(MINUTE))
          .when(d == "watts", ln.rlike(WATTS) | (F.col("line_no") == 2)).when(d == "wide", ln.rlike(WIDE))
          .otherwise(F.lit(False)))
    reason = F.when(~d.isin(list(DIALECTS)), "unknown dialect").otherwise("does not match dialect")
    return lines.filter((F.col("line_no") > 1) & ~ok).select("file_name", "line_no", "line", reason.alias("reason"))
