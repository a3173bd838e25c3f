"""Profiling and segment statistics of the survey files and the cohort.

Column profiles run as one wide aggregate (one scan) plus, where distinct
values matter, a long ``(column, value)`` form with map-side partial
aggregation.  Segment statistics unpivot the coded answers so every
(variable, level) pair is one group of a single ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslens.functions.codes import clean_code, code_in, is_blank, plain_decimal, strip_ws
from stresslens.operators.clean import regroup
from stresslens.operators.profile import long_form, top_k_per_group
from stresslens.operators.ranks import exact_quantiles
from stresslens.plans.cohort import employees
from stresslens.plans.features import PART_TIME, PERMANENT, TEMPORARY
from stresslens.plans.sqltext import EMPLOYEES, blank, code, dec, is_in, strip
from stresslens.sources.tables import SCHEMAS, read_table

# ---------------------------------------------------------------- file profiles

_TYPE_NAMES = {"StringType": "string", "LongType": "bigint", "IntegerType": "int", "DoubleType": "double",
               "BooleanType": "boolean"}


def _type_name(dt: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dt).__name__, dt.simpleString())


def profile_columns(spark: SparkSession, data_dir: str, table: str = "adult_detail", key: str = "PB030") -> DataFrame:
    """Per column: type, nulls, blanks, null %, distinct values, first value.

    Null and blank counts and the value on the smallest key come from one
    wide aggregate.  Distinct counts come from the long form grouped by
    ``(column, value)`` and then by column, which scales with the number of
    distinct values rather than with a per-column expansion.
    """
    df = read_table(spark, data_dir, table).dropDuplicates([key])
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & (strip_ws(c) == "")).alias(f"{f.name}__blanks"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__blanks"))
        aggs.append(F.min_by(c.cast("string"), F.col(key)).alias(f"{f.name}__first"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(_type_name(f.dataType)).alias("type"),
            F.col(f"{f.name}__nulls").alias("nulls"),
            F.col(f"{f.name}__blanks").alias("blanks"),
            F.try_divide(F.lit(100.0) * (F.col(f"{f.name}__nulls") + F.col(f"{f.name}__blanks")), F.col("__n")).alias(
                "null_pct"
            ),
            F.col(f"{f.name}__first").alias("first_value"),
        )
        for f in fields
    ])
    profile = wide.select(F.explode(rows).alias("r")).select("r.*")
    distinct = (
        long_form(df, [f.name for f in fields], name="column", value="value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.lit(1).alias("_one"))
        .groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    )
    out = profile.join(distinct, "column", "left")
    return out.select("column", "type", "nulls", "blanks", "null_pct",
                      F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), "first_value")


def _profile_sql(table: str, key: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        is_text = isinstance(f.dataType, T.StringType)
        blanks = f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND {strip(f.name)} = '')" if is_text else "0"
        parts.append(f"""SELECT '{f.name}' AS "column", '{_type_name(f.dataType)}' AS type,
  count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {blanks} AS blanks,
  100.0 * (count(*) FILTER (WHERE {f.name} IS NULL) + {blanks}) / count(*) AS null_pct,
  count(DISTINCT {f.name}) AS "distinct", CAST(arg_min({f.name}, {key}) AS VARCHAR) AS first_value FROM t""")
    return f"WITH t AS (SELECT DISTINCT * FROM {table})\n" + "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql("adult_detail", "PB030")


def approx_column_profile(spark: SparkSession, data_dir: str, table: str = "adult_detail",
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts per column in one scan (HyperLogLog++).

    No de-duplication: identical repeated rows never change distinct values,
    so the whole file is read once with no shuffle of rows.
    """
    df = read_table(spark, data_dir, table)
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"),
                  *[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"{c}__d") for c in names])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("__n").alias("n"), F.col(f"{c}__d").alias("approx_distinct"))
        for c in names
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def null_report(spark: SparkSession, data_dir: str, table: str = "household_detail", key: str = "HB030") -> DataFrame:
    """Columns with missing cells, worst first, with a severity mark."""
    df = read_table(spark, data_dir, table).dropDuplicates([key])
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in df.schema.fields:
        missing = is_blank(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("missing"), F.col("__n").alias("n"))
        for f in df.schema.fields
    ])
    long = wide.select(F.explode(rows).alias("r")).select("r.*").where(F.col("missing") > 0)
    long = long.withColumn("pct", F.lit(100.0) * F.col("missing") / F.col("n"))
    severity = F.when(F.col("pct") > 50, "high").when(F.col("pct") > 20, "medium").otherwise("low")
    w = Window.orderBy(F.col("pct").desc(), F.col("column").asc())
    return long.select("column", "missing", "pct", severity.alias("severity"),
                       F.row_number().over(w).alias("rank"))


def _null_report_sql() -> str:
    parts = []
    for f in SCHEMAS["household_detail"].fields:
        miss = blank(f.name) if isinstance(f.dataType, T.StringType) else f"{f.name} IS NULL"
        parts.append(f"SELECT '{f.name}' AS col, count(*) FILTER (WHERE {miss}) AS missing, count(*) AS n FROM t")
    return f"""WITH t AS (SELECT DISTINCT * FROM household_detail),
m AS ({' UNION ALL '.join(parts)}),
p AS (SELECT col, missing, 100.0 * missing / n AS pct FROM m WHERE missing > 0)
SELECT col AS "column", missing, pct,
  CASE WHEN pct > 50 THEN 'high' WHEN pct > 20 THEN 'medium' ELSE 'low' END AS severity,
  CAST(row_number() OVER (ORDER BY pct DESC, col ASC) AS INT) AS rank FROM p"""


NULL_REPORT_SQL = _null_report_sql()


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of every level of the coded household answers."""
    book = read_table(spark, data_dir, "codebook").dropDuplicates(["variable", "code"])
    variables = sorted(r["variable"] for r in book.select("variable").distinct().collect())
    hd = read_table(spark, data_dir, "household_detail").dropDuplicates(["HB030"])
    present = [c for c in hd.columns if c in set(variables)]
    long = long_form(hd.select(*present), present, name="variable", value="raw")
    counts = long.groupBy("variable", clean_code("raw").alias("level")).agg(F.count(F.lit(1)).alias("rows"))
    totals = F.sum("rows").over(Window.partitionBy("variable"))
    ordered = book.groupBy("variable").agg(F.max(F.col("position").isNotNull()).alias("_ordered"))
    positions = book.join(F.broadcast(ordered), "variable").where("_ordered").select(
        "variable", F.col("code").alias("level"), "position")
    out = counts.withColumn("share", F.col("rows") / totals).join(F.broadcast(positions), ["variable", "level"], "left")
    return out.select("variable", "level", "rows", "share", "position")


def value_frequencies_sql(variables: list[str]) -> str:
    unions = " UNION ALL ".join(f"SELECT '{v}' AS variable, {code(v)} AS level FROM t" for v in variables)
    return f"""WITH t AS (SELECT DISTINCT * FROM household_detail),
book AS (SELECT DISTINCT variable, code, position FROM codebook),
ordered AS (SELECT variable FROM book GROUP BY variable HAVING count(position) > 0),
c AS (SELECT variable, level, count(*) AS rows FROM ({unions}) GROUP BY ALL)
SELECT c.variable, c.level, c.rows, c.rows / sum(c.rows) OVER (PARTITION BY c.variable) AS share, b.position
FROM c LEFT JOIN book b ON b.variable = c.variable AND b.code = c.level
  AND b.variable IN (SELECT variable FROM ordered)"""


_HOUSEHOLD_CODED = [
    "HX060", "vhPobreza", "vhMATDEP", "HS011", "HS021", "HS031", "HS060", "HS120", "HS040", "HS050",
    "HS090", "HS110", "HS150", "HD080", "HH050", "HH010", "HH021", "HI010", "HI040", "HS200", "HS210", "HS220",
]
VALUE_FREQUENCIES_SQL = value_frequencies_sql(_HOUSEHOLD_CODED)


def raw_token_audit(spark: SparkSession, data_dir: str, table: str = "household_detail", top: int = 6) -> DataFrame:
    """Most frequent raw tokens of each text column, exactly as stored.

    Token counts get map-side partial aggregation; the top ``top`` per column
    uses a sharded exact top-k so a column with many distinct tokens is not
    ranked in a single task.
    """
    df = read_table(spark, data_dir, table)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = long_form(df.select(*text), text, name="column", value="raw")
    counts = long.groupBy("column", F.coalesce(F.col("raw"), F.lit("<null>")).alias("token")).agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = top_k_per_group(counts, ["column"], [F.col("rows").desc(), F.col("token").asc()], top,
                             shard_key=F.xxhash64("token"))
    return ranked.select("column", "rank", "token", "rows")


def _raw_token_sql() -> str:
    text = [f.name for f in SCHEMAS["household_detail"].fields if isinstance(f.dataType, T.StringType)]
    unions = " UNION ALL ".join(f"SELECT '{c}' AS col, coalesce({c}, '<null>') AS token FROM household_detail"
                                for c in text)
    return f"""WITH c AS (SELECT col, token, count(*) AS rows FROM ({unions}) GROUP BY ALL),
r AS (SELECT col, token, rows, row_number() OVER (PARTITION BY col ORDER BY rows DESC, token ASC) AS rank FROM c)
SELECT col AS "column", CAST(rank AS INT) AS rank, token, rows FROM r WHERE rank <= 6"""


RAW_TOKEN_AUDIT_SQL = _raw_token_sql()

# --------------------------------------------------------------- segment stats

CATEGORY_VARIABLES = ("HH021", "PL141", "PL145", "PE041", "HX060")
_ADULT_CODED = {"PL141", "PL145", "PE041", "PH010"}


def _split(variables) -> tuple[list[str], list[str]]:
    adult = [v for v in variables if v in _ADULT_CODED or v.startswith("P")]
    household = [v for v in variables if v not in adult]
    return adult, household


def level_rates(emp: DataFrame, variables) -> DataFrame:
    """Employees and stress rate per (variable, non-missing level)."""
    long = long_form(emp.select("label", *variables), variables, keep=["label"], name="variable", value="raw")
    long = long.withColumn("level", clean_code("raw")).where(F.col("level").isNotNull())
    return long.groupBy("variable", "level").agg(
        F.count(F.lit(1)).alias("employees"),
        (F.lit(100.0) * F.avg("label")).alias("rate"),
    )


def stress_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stressed employees per level of each categorical answer."""
    adult, household = _split(CATEGORY_VARIABLES)
    emp = employees(spark, data_dir, adult_columns=adult, household_columns=household, label=True)
    rates = level_rates(emp, list(CATEGORY_VARIABLES))
    w = Window.partitionBy("variable").orderBy(F.col("rate").desc(), F.col("level").asc())
    return rates.select("variable", "level", "employees", "rate", F.row_number().over(w).alias("rank"))


def _level_rates_sql(variables) -> str:
    unions = " UNION ALL ".join(f"SELECT '{v}' AS variable, {code(v)} AS level, label FROM emp" for v in variables)
    return EMPLOYEES + f""", lv AS (SELECT variable, level, count(*) AS employees, 100.0 * avg(label) AS rate
  FROM ({unions}) WHERE level IS NOT NULL GROUP BY variable, level)
"""


STRESS_RATE_BY_CATEGORY_SQL = _level_rates_sql(CATEGORY_VARIABLES) + """
SELECT variable, level, employees, rate,
  CAST(row_number() OVER (PARTITION BY variable ORDER BY rate DESC, level ASC) AS INT) AS rank FROM lv"""

RISK_SEGMENT_VARIABLES = ("HS040", "HS050", "HS090", "HS110", "HD080", "HH050", "vhPobreza", "vhMATDEP", "PH010",
                          "HS150")


def top_risk_segments(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """The ``k`` (variable, level) segments with the highest stress rate."""
    adult, household = _split(RISK_SEGMENT_VARIABLES)
    emp = employees(spark, data_dir, adult_columns=adult, household_columns=household, label=True)
    rates = level_rates(emp, list(RISK_SEGMENT_VARIABLES))
    order = [F.col("rate").desc(), F.col("employees").desc(), F.col("variable").asc(), F.col("level").asc()]
    top = rates.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "variable", "level", "employees", "rate")


TOP_RISK_SEGMENTS_SQL = _level_rates_sql(RISK_SEGMENT_VARIABLES) + """
SELECT CAST(row_number() OVER (ORDER BY rate DESC, employees DESC, variable, level) AS INT) AS rank,
  variable, level, employees, rate FROM lv ORDER BY rate DESC, employees DESC, variable, level LIMIT 16"""


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary and stress share under overlapping segments, one pass."""
    emp = employees(spark, data_dir, adult_columns=["PY010N", "PL141", "PL145"], household_columns=["HH021"],
                    label=True)
    emp = emp.withColumn("salary", plain_decimal("PY010N"))
    segments = {
        "all": F.lit(True),
        "temporary": code_in("PL141", TEMPORARY),
        "part_time": code_in("PL145", PART_TIME),
        "renting": code_in("HH021", ("3", "4")),
        "stressed": F.col("label") == 1,
    }
    aggs = []
    for name, cond in segments.items():
        aggs += [
            F.count_if(cond).alias(f"{name}__n"),
            F.avg(F.when(cond, F.col("label"))).alias(f"{name}__share"),
        ]
    wide = emp.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("segment"), F.col(f"{n}__n").alias("employees"),
                 F.col(f"{n}__share").alias("stress_share"))
        for n in segments
    ])
    counts = wide.select(F.explode(rows).alias("r")).select("r.*")
    member = emp.select("salary", F.explode(F.array_compact(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in segments.items()]))).alias("segment"))
    medians = exact_quantiles(member, ["segment"], "salary", [0.5]).select(
        "segment", F.col("value").alias("median_salary"))
    return counts.join(medians, "segment", "left").select("segment", "employees", "median_salary", "stress_share")


def _segment_sql() -> str:
    segs = {
        "all": "true",
        "temporary": is_in("PL141", TEMPORARY),
        "part_time": is_in("PL145", PART_TIME),
        "renting": is_in("HH021", ("3", "4")),
        "stressed": "label = 1",
    }
    parts = [
        f"""SELECT '{n}' AS segment, count(*) FILTER (WHERE {c}) AS employees,
  quantile_cont({dec('PY010N')}, 0.5) FILTER (WHERE {c}) AS median_salary,
  avg(label) FILTER (WHERE {c}) AS stress_share FROM emp"""
        for n, c in segs.items()
    ]
    return EMPLOYEES + "\nUNION ALL\n".join(parts)


SEGMENT_STATS_SQL = _segment_sql()

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated deciles and quartiles of salary and household income per class."""
    emp = employees(spark, data_dir, adult_columns=["PY010N"], household_columns=["HY020"], label=True)
    long = long_form(emp.select("label", plain_decimal("PY010N").alias("PY010N"), plain_decimal("HY020").alias("HY020")),
                     ["PY010N", "HY020"], keep=["label"], name="variable", value="x", cast=None)
    found = exact_quantiles(long, ["variable", "label"], "x", QUANTILES)
    cells = long.select("variable", "label").distinct().crossJoin(
        long.sparkSession.createDataFrame([(q,) for q in QUANTILES], "q double"))
    return cells.join(found, ["variable", "label", "q"], "left").select("variable", "label", "q", "value")


QUANTILES_BY_CLASS_SQL = EMPLOYEES + f"""
, x AS (SELECT 'PY010N' AS variable, label, {dec('PY010N')} AS v FROM emp
        UNION ALL SELECT 'HY020', label, {dec('HY020')} FROM emp),
g AS (SELECT variable, label, quantile_cont(v, [0.10, 0.25, 0.50, 0.75, 0.90]) AS vals FROM x GROUP BY ALL)
SELECT variable, label, unnest([0.10, 0.25, 0.50, 0.75, 0.90])::DOUBLE AS q, unnest(vals) AS value FROM g"""

NUMERIC_VARIABLES = ("PY010N", "PY020N", "PL060", "PL200", "HY020", "HH070", "HX040", "HH030")


def numeric_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with label and the eight numeric features parsed."""
    adult, household = _split(NUMERIC_VARIABLES)
    emp = employees(spark, data_dir, adult_columns=adult, household_columns=household, label=True)
    return emp.select("person_id", "label", *[plain_decimal(v).alias(v) for v in NUMERIC_VARIABLES])


def means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric feature per class and the ratio of the means."""
    num = numeric_frame(spark, data_dir)
    aggs = []
    for v in NUMERIC_VARIABLES:
        aggs += [F.avg(F.when(F.col("label") == 0, F.col(v))).alias(f"{v}__0"),
                 F.avg(F.when(F.col("label") == 1, F.col(v))).alias(f"{v}__1")]
    wide = num.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}__0").alias("mean0"), F.col(f"{v}__1").alias("mean1"),
                 F.try_divide(F.col(f"{v}__0"), F.when(F.col(f"{v}__1") != 0, F.col(f"{v}__1"))).alias("ratio"))
        for v in NUMERIC_VARIABLES
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


MEANS_BY_CLASS_SQL = EMPLOYEES + "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS variable, avg({dec(v)}) FILTER (WHERE label = 0) AS mean0,
  avg({dec(v)}) FILTER (WHERE label = 1) AS mean1,
  avg({dec(v)}) FILTER (WHERE label = 0) / nullif(avg({dec(v)}) FILTER (WHERE label = 1), 0) AS ratio FROM emp"""
    for v in NUMERIC_VARIABLES
)

HIST_BINS = 30


def histogram(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins of household income per class over the class's range.

    Per-class range and count are one small aggregate (bounded by the number
    of classes) broadcast back to the rows; counts per bin then aggregate
    map-side, and a generated grid fills empty bins with 0.
    """
    emp = employees(spark, data_dir, household_columns=["HY020"], label=True)
    x = emp.select("label", plain_decimal("HY020").alias("x")).where(F.col("x").isNotNull())
    stats = x.groupBy("label").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int") + 1
    binned = x.join(F.broadcast(stats), "label").select(
        "label", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        "label", "lo", "hi", "n", "width",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
        .alias("bin"),
    )
    out = grid.join(counts, ["label", "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    const = F.col("hi") == F.col("lo")
    return out.select(
        "label", "bin",
        F.when(const, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(const, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
        F.when(const, F.lit(None).cast("double")).otherwise(F.col("count") / (F.col("n") * F.col("width"))).alias(
            "density"),
    )


HISTOGRAM_SQL = EMPLOYEES + f"""
, x AS (SELECT label, {dec('HY020')} AS x FROM emp WHERE {dec('HY020')} IS NOT NULL),
s AS (SELECT label, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 30 AS width FROM x GROUP BY label),
b AS (SELECT x.label, CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((x.x - s.lo) / s.width) AS INT) + 1, 30) END AS bin
      FROM x JOIN s USING (label)),
c AS (SELECT label, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT s.*, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS bin FROM s)
SELECT g.label, CAST(g.bin AS INT) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * width END AS lower,
  CASE WHEN hi = lo THEN hi ELSE lo + g.bin * width END AS upper,
  coalesce(c.cnt, 0) AS count,
  CASE WHEN hi = lo THEN NULL ELSE coalesce(c.cnt, 0) / (n * width) END AS density
FROM g LEFT JOIN c ON c.label = g.label AND c.bin = g.bin"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whisker ends within 1.5 IQR and outlier count per class."""
    emp = employees(spark, data_dir, adult_columns=["PY010N"], label=True)
    x = emp.select("label", plain_decimal("PY010N").alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(x, ["label"], "x", (0.25, 0.5, 0.75)).groupBy("label").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = x.join(F.broadcast(q), "label")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("label", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("low_whisker"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("high_whisker"),
    )
    out = j.join(F.broadcast(w.select("label", "low_whisker", "high_whisker")), "label").groupBy("label").agg(
        F.count_if((F.col("x") < F.col("low_whisker")) | (F.col("x") > F.col("high_whisker"))).alias("outliers"))
    return w.join(out, "label").select("label", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


BOX_STATS_SQL = EMPLOYEES + f"""
, x AS (SELECT label, {dec('PY010N')} AS x FROM emp WHERE {dec('PY010N')} IS NOT NULL),
q AS (SELECT label, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM x GROUP BY label),
w AS (SELECT q.label, q1, median, q3,
        min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
        max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS high_whisker
      FROM x JOIN q USING (label) GROUP BY ALL)
SELECT w.label, q1, median, q3, low_whisker, high_whisker,
  (SELECT count(*) FROM x WHERE x.label = w.label AND (x.x < low_whisker OR x.x > high_whisker)) AS outliers
FROM w"""

CONDITIONS = (("HS120", ("1", "2")), ("HS060", ("2",)), ("HS011", ("1", "2")), ("HS021", ("1", "2")),
              ("HS031", ("1", "2")))


def component_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per observed code of each stress condition, and whether it meets it."""
    variables = [v for v, _ in CONDITIONS]
    emp = employees(spark, data_dir, household_columns=variables)
    long = long_form(emp.select(*variables), variables, name="variable", value="raw").withColumn("code", clean_code("raw"))
    counts = long.groupBy("variable", "code").agg(F.count(F.lit(1)).alias("employees"))
    meets = None
    for v, codes in CONDITIONS:
        cond = (F.col("variable") == v) & F.col("code").isin(list(codes))
        meets = cond if meets is None else (meets | cond)
    total = F.sum("employees").over(Window.partitionBy("variable"))
    return counts.select("variable", "code", F.coalesce(meets, F.lit(False)).alias("meets"), "employees",
                         (F.col("employees") / total).alias("share"))


def _component_sql() -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{v}' AS variable, {code(v)} AS code, coalesce({code(v)} IN ({', '.join(repr(c) for c in cs)}), false) AS meets FROM emp"
        for v, cs in CONDITIONS)
    return EMPLOYEES + f"""
, c AS (SELECT variable, code, meets, count(*) AS employees FROM ({unions}) GROUP BY ALL)
SELECT variable, code, meets, employees, employees / sum(employees) OVER (PARTITION BY variable) AS share FROM c"""


COMPONENT_PREVALENCE_SQL = _component_sql()


def contingency_table(spark: SparkSession, data_dir: str, variable: str = "HH021") -> DataFrame:
    """Employees by level of ``variable`` and stress class, zero cells filled."""
    adult, household = _split([variable])
    emp = employees(spark, data_dir, adult_columns=adult, household_columns=household, label=True)
    lv = emp.select(clean_code(variable).alias("level"), "label").where(F.col("level").isNotNull())
    return lv.groupBy("level").agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))


CONTINGENCY_TABLE_SQL = EMPLOYEES + f"""
SELECT {code('HH021')} AS level, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
FROM emp WHERE {code('HH021')} IS NOT NULL GROUP BY 1"""

# Text columns excluded from the missingness screen: ids, years, countries.
_NOT_SCREENED = {"PB030", "PB010", "PB020", "HB030", "HB010", "HB020"}


def _screened_columns() -> tuple[list[tuple[str, bool]], list[tuple[str, bool]]]:
    def cols(table):
        return [(f.name, isinstance(f.dataType, T.StringType)) for f in SCHEMAS[table].fields
                if f.name not in _NOT_SCREENED and not f.name.endswith("_F")]
    return cols("adult_detail"), cols("household_detail")


def missingness_vs_label(spark: SparkSession, data_dir: str, min_missing: int = 5, gap_cut: float = 10.0) -> DataFrame:
    """Stress rate where each column is present versus missing."""
    adult, household = _screened_columns()
    emp = employees(spark, data_dir, adult_columns=[c for c, _ in adult], household_columns=[c for c, _ in household],
                    label=True)
    aggs = []
    for c, is_text in adult + household:
        miss = is_blank(c) if is_text else F.col(c).isNull()
        aggs += [
            F.count_if(miss).alias(f"{c}__m"),
            F.avg(F.when(~miss, F.col("label"))).alias(f"{c}__p"),
            F.avg(F.when(miss, F.col("label"))).alias(f"{c}__q"),
        ]
    wide = emp.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("n_missing"),
                 (F.lit(100.0) * F.col(f"{c}__p")).alias("rate_present"),
                 (F.lit(100.0) * F.col(f"{c}__q")).alias("rate_missing"))
        for c, _ in adult + household
    ])
    long = wide.select(F.explode(rows).alias("r")).select("r.*").where(F.col("n_missing") > min_missing)
    gap = F.col("rate_missing") - F.col("rate_present")
    return long.select("column", "n_missing", "rate_present", "rate_missing", gap.alias("gap"),
                       F.coalesce(F.abs(gap) > gap_cut, F.lit(False)).alias("flagged"))


def _missingness_sql() -> str:
    adult, household = _screened_columns()
    parts = []
    for c, is_text in adult + household:
        miss = blank(c) if is_text else f"{c} IS NULL"
        parts.append(f"""SELECT '{c}' AS col, count(*) FILTER (WHERE {miss}) AS n_missing,
  100.0 * avg(label) FILTER (WHERE NOT ({miss})) AS rate_present,
  100.0 * avg(label) FILTER (WHERE {miss}) AS rate_missing FROM emp""")
    return EMPLOYEES + f""", m AS ({' UNION ALL '.join(parts)})
SELECT col AS "column", n_missing, rate_present, rate_missing, rate_missing - rate_present AS gap,
  coalesce(abs(rate_missing - rate_present) > 10, false) AS flagged FROM m WHERE n_missing > 5"""


MISSINGNESS_VS_LABEL_SQL = _missingness_sql()

# ------------------------------------------------------------- salary medians

CONTRACT_CLASSES = {"temporary": TEMPORARY, "permanent": PERMANENT}


def contract_class(c="PL141"):
    return regroup(clean_code(c), CONTRACT_CLASSES)


def schedule_code() -> Column:
    """1 (full time) or 2 (part time); any other code is missing."""
    code = clean_code("PL145")
    return F.when(code.isin("1", "2"), code)


def salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort salaries with their (occupation group, schedule, contract) keys."""
    emp = employees(spark, data_dir, adult_columns=["PL051A", "PL145", "PL141", "PY010N"])
    return emp.select(
        (F.floor(plain_decimal("PL051A") / 10) * 10).cast("int").alias("occ_group"),
        schedule_code().alias("schedule"),
        contract_class().alias("contract"),
        plain_decimal("PY010N").alias("salary"),
    ).where(F.col("salary").isNotNull())


def salary_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary per (occupation group, schedule, contract), with the
    occupation-only and overall fallback levels, from one grouping-sets pass."""
    rows = salary_rows(spark, data_dir)
    full = F.col("occ_group").isNotNull() & F.col("schedule").isNotNull() & F.col("contract").isNotNull()
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    def key(level, occ, schedule, contract):
        return F.struct(F.lit(level).alias("level"), occ.alias("occ_group"), schedule.alias("schedule"),
                        contract.alias("contract"))

    levels = F.array_compact(F.array(
        F.when(full, key("full", F.col("occ_group"), F.col("schedule"), F.col("contract"))),
        F.when(F.col("occ_group").isNotNull(), key("occupation", F.col("occ_group"), null_s, null_s)),
        key("all", null_i, null_s, null_s),
    ))
    long = rows.select("salary", F.explode(levels).alias("k")).select("salary", "k.*")
    # One non-null key per group so the ranking joins never compare nulls.
    group = F.concat_ws("|", "level", F.coalesce(F.col("occ_group").cast("string"), F.lit("~")),
                        F.coalesce("schedule", F.lit("~")), F.coalesce("contract", F.lit("~")))
    long = long.withColumn("_group", group)
    keys = long.groupBy("_group", "level", "occ_group", "schedule", "contract").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_quantiles(long, ["_group"], "salary", [0.5]).select("_group", F.col("value").alias("median"))
    return keys.join(medians, "_group").select("level", "occ_group", "schedule", "contract", "median", "n")


_SALARY_SQL = EMPLOYEES + f"""
, s AS (SELECT CAST(floor({dec('PL051A')} / 10) * 10 AS INT) AS occ_group, 
    CASE WHEN {code('PL145')} IN ('1', '2') THEN {code('PL145')} END AS schedule,
    CASE WHEN {code('PL141')} IN ('11', '12') THEN 'temporary' WHEN {code('PL141')} IN ('21', '22') THEN 'permanent' END
      AS contract, {dec('PY010N')} AS salary FROM emp WHERE {dec('PY010N')} IS NOT NULL)
"""
SALARY_GROUP_MEDIANS_SQL = _SALARY_SQL + """
SELECT 'full' AS level, occ_group, schedule, contract, quantile_cont(salary, 0.5) AS median, count(*) AS n
FROM s WHERE occ_group IS NOT NULL AND schedule IS NOT NULL AND contract IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'occupation', occ_group, NULL, NULL, quantile_cont(salary, 0.5), count(*) FROM s
WHERE occ_group IS NOT NULL GROUP BY occ_group
UNION ALL
SELECT 'all', NULL, NULL, NULL, quantile_cont(salary, 0.5), count(*) FROM s"""


def approx_group_medians(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median salary per full key within a rank error of n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so a very large
    group never has to hold all of its values in one task.
    """
    rows = salary_rows(spark, data_dir).where(
        F.col("occ_group").isNotNull() & F.col("schedule").isNotNull() & F.col("contract").isNotNull())
    return rows.groupBy("occ_group", "schedule", "contract").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", 0.5, accuracy).alias("approx_median"),
    )


# The rank rule of the approximate median, checked in tests against the rows.
APPROX_MEDIAN_RANK_CHECK_SQL = _SALARY_SQL + """
SELECT occ_group, schedule, contract, count(*) AS n, list(salary) AS salaries FROM s
WHERE occ_group IS NOT NULL AND schedule IS NOT NULL AND contract IS NOT NULL GROUP BY ALL"""
