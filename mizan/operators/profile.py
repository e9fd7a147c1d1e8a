"""Column and table profiling built on one value histogram.

Every column of every profiled table is unpivoted to ``(table, column,
value)`` and grouped once: the *value histogram* holds one row per distinct
value with its count and first source position. Normalisation, parsing and
pattern tests then run once per distinct value instead of once per row, and
every column metric is a count-weighted aggregate over the histogram. The
grouping uses map-side partial aggregation, so a value that fills a third of
a table (a cash account, NULL) collapses inside each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.operators.sequence import running_offsets, stored_in_order
from mizan.functions import parsing as P
from mizan.functions import sqltext as Q
from mizan.functions import text as T
from mizan.functions.hashing import record_hash

# Physical classes in the order a value is tested.
PHYSICAL_CLASSES = ["boolean", "integer", "float", "date", "string"]

# Characters whose presence in the first six characters hints at a currency.
CURRENCY_HINT = "[$€£¥ردSUA]"

EMAIL_RE = "^[^@" + T.WS_CLASS[1:-1] + "]+@[^@" + T.WS_CLASS[1:-1] + "]+\\.[^@" + T.WS_CLASS[1:-1] + "]+$"
URL_RE = "(?i)^https?://" + T.NON_WS_CLASS + "+$"
PHONE_RE = "^\\+?" + P.UDIGIT + "[" + P.UDIGIT[1:-1] + T.WS_CLASS[1:-1] + "\\-()]{6,18}" + P.UDIGIT + "$"
NATIONAL_ID_RE = "^" + P.UDIGIT + "{9,12}$"

# Name keywords for the semantic type, tested in this order, first hit wins.
SEMANTIC_NAME_RULES = [
    ("email", ["email", "e-mail", "بريد"]),
    ("phone", ["phone", "mobile", "tel", "هاتف", "جوال", "موبايل"]),
    ("national_id", ["national_id", "nid", "iqama", "رقم الهوية", "الهوية"]),
    ("url", ["url", "link", "website", "موقع", "رابط"]),
    ("address", ["address", "city", "country", "region", "عنوان", "مدينة", "دولة", "منطقة"]),
    ("date", ["date", "تاريخ"]),
    ("datetime", ["timestamp", "datetime", "وقت"]),
    ("amount", ["amount", "price", "cost", "revenue", "total", "salary",
                "سعر", "تكلفة", "ايراد", "راتب", "اجمالي"]),
    ("quantity", ["qty", "quantity", "count", "عدد", "كمية"]),
    ("percentage", ["pct", "percent", "rate", "نسبة"]),
    ("status", ["status", "state", "حالة"]),
    ("category", ["category", "type", "class", "نوع", "فية", "صنف"]),
    ("code", ["code", "كود", "رمز"]),
    ("id", ["_id", "id_", "id", "رقم", "معرف"]),
    ("name", ["name", "title", "اسم", "عنوان"]),
    ("description", ["description", "notes", "comment", "وصف", "ملاحظ"]),
]

# Identifier-like column names (for relationship scoring and table classes).
ID_NAME_TOKENS = ["id", "code", "number", "no", "key", "رقم", "كود", "معرف"]


WHOLE_NUMBERS = ("bigint", "int", "smallint", "tinyint")


@dataclass(frozen=True)
class ProfileSource:
    """A table to profile: its name, rows, text columns and source-order columns."""

    table_name: str
    df: DataFrame
    columns: list[str]
    order: list[str]


def _position(df: DataFrame, order: list[str]) -> Column:
    """Source position as a struct (at decimal, name string) for any table, NULL first.

    ``at`` holds up to two whole numbers, such as file and row: the first leads.
    """
    longs = [c for c in order if dict(df.dtypes)[c] in WHOLE_NUMBERS]
    strs = [c for c in order if c not in longs]
    p1, p2 = (F.coalesce(F.col(c).cast("bigint"), F.lit(-(1 << 63))).cast("decimal(19,0)") if c else F.lit(0).cast("decimal(19,0)")
              for c in (longs + [None, None])[:2])
    at = (p1 * F.lit(str(10 ** 19)).cast("decimal(20,0)") + p2).cast("decimal(38,0)")
    name = F.col(strs[0]).cast("string") if strs else F.lit(None).cast("string")
    return F.struct(at.alias("at"), name.alias("name"))


def _number_order(df: DataFrame, order: list[str]) -> bool:
    return all(dict(df.dtypes)[c] in WHOLE_NUMBERS for c in order)


def long_values(src: ProfileSource) -> DataFrame:
    """Unpivot a table to (table_name, column_name, ordinal, pos, value), NULLs kept."""
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(src.columns)
    ])
    return src.df.select(
        F.lit(src.table_name).alias("table_name"), _position(src.df, src.order).alias("pos"),
        F.inline(cells),
    )


def value_histogram(sources: list[ProfileSource]) -> DataFrame:
    """(table_name, column_name, ordinal, value, cnt, first_pos) for all sources, whose table names differ.

    A position of numbers is one decimal, whose minimum can be hash aggregated; that of
    a struct or text makes Spark sort every cell.
    """
    parts = []
    for s in sources:
        groups = long_values(s).groupBy("table_name", "column_name", "ordinal", "value")
        first = F.min("pos.at") if _number_order(s.df, s.order) else F.min("pos")
        counted = groups.agg(F.count(F.lit(1)).alias("cnt"), first.alias("first_pos"))
        if _number_order(s.df, s.order):
            counted = counted.withColumn("first_pos", F.struct(F.col("first_pos").alias("at"), F.lit(None).cast("string").alias("name")))
        parts.append(counted)
    return reduce(DataFrame.unionByName, parts)


PCT_STRIPPED = "regexp_replace(`norm`, '%$', '')"


def classify_values(vh: DataFrame) -> DataFrame:
    """Per distinct value: normalised form, null-likeness and pattern tests.

    Computed in stages (normal form, number text, pattern flags, class) so
    each test runs once per value and generated code stays small; the
    expressions are SQL text, one JVM call per column.
    """
    Q.ensure_functions(vh.sparkSession)
    v = "`value`"
    s1 = vh.withColumn("_forms", F.expr(f"{Q.FORMS_FUNCTION}({v})")).select(
        *vh.columns, "_forms.norm", F.col("_forms.trimmed").alias("_trim"), "_forms.arabic_ratio", "_forms.english_ratio")
    norm = "`norm`"
    s2 = s1.select("*", F.expr(Q.number_text(norm)).alias("_nt"))
    s3 = s2.select(
        "*",
        F.expr(f"({v} IS NULL OR {Q.null_like(norm)})").alias("null_like"),
        F.expr(f"({v} IS NOT NULL AND `_trim` = '')").alias("blank"),
        F.expr(f"coalesce(regexp_replace(`_nt`, '%$', '') RLIKE {Q.lit(P.NUMBER_RE)}, false)").alias("is_number"),
        F.expr(f"(endswith({norm}, '%') AND {Q.looks_number(PCT_STRIPPED)})").alias("is_percentage"),
        F.expr(Q.looks_date(norm)).alias("is_date"),
        F.expr(f"({Q.parse_boolean(norm)} IS NOT NULL)").alias("_is_bool"),
        F.expr(f"({norm} IN ('0', '1'))").alias("_is01"),
        F.expr(f"(`_trim` RLIKE {Q.lit(P.INT_RE)})").alias("_is_int"),
    )
    base_class = (
        "CASE WHEN `_is01` THEN '01' WHEN `_is_bool` THEN 'boolean' WHEN `_is_int` THEN 'integer' "
        "WHEN `is_number` THEN 'float' WHEN `is_date` THEN 'date' ELSE 'string' END"
    )
    return s3.select(
        "table_name", "column_name", "ordinal", "value", "cnt", "first_pos", "norm", "null_like", "blank",
        F.expr(base_class).alias("base_class"), "is_number", "is_percentage", "is_date",
        F.expr(f"coalesce(substring({v}, 1, 6) RLIKE {Q.lit(CURRENCY_HINT)}, false)").alias("is_currency"),
        "arabic_ratio", "english_ratio",
        F.expr(f"CAST({Q.amount_from_numtext('`_nt`')} AS DOUBLE)").alias("number"),
        F.expr(f"length({v})").alias("length"),
    )


def _w(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("cnt")).otherwise(F.lit(0))).cast("bigint")


def column_profiles(classified: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values, uniqueness and min/max per column."""
    nn = ~F.col("null_like")
    agg = classified.groupBy("table_name", "column_name", "ordinal").agg(
        F.sum("cnt").cast("bigint").alias("total"),
        _w(F.col("null_like")).alias("null_count"),
        _w(F.col("blank")).alias("empty_string_count"),
        F.count(F.when(nn, F.lit(1))).cast("bigint").alias("unique_count"),
        F.min(F.when(nn, F.col("value"))).alias("min_value"),
        F.max(F.when(nn, F.col("value"))).alias("max_value"),
    )
    return agg.select(
        "table_name", "column_name", "ordinal", "total", "null_count",
        F.when(F.col("total") > 0, 100.0 * F.col("null_count") / F.col("total")).otherwise(0.0).alias("null_percentage"),
        "empty_string_count", "unique_count",
        F.when(F.col("total") > 0, F.col("unique_count") / F.col("total")).otherwise(0.0).alias("uniqueness_ratio"),
        "min_value", "max_value",
    )


def pattern_shares(classified: DataFrame) -> DataFrame:
    """Shares (in %) of number/date/percentage/currency-like values and script shares."""
    nn = ~F.col("null_like")
    n = _w(nn)

    def pct(cond: Column) -> Column:
        return F.when(n > 0, 100.0 * _w(nn & cond) / n).otherwise(0.0)

    def mean_ratio(c: str) -> Column:
        s = F.sum(F.when(nn, F.col(c) * F.col("cnt")).otherwise(0.0))
        return F.when(n > 0, 100.0 * s / n).otherwise(0.0)

    return classified.groupBy("table_name", "column_name", "ordinal").agg(
        pct(F.col("is_number")).alias("numeric_pct"),
        pct(F.col("is_percentage")).alias("percentage_pct"),
        pct(F.col("is_date")).alias("date_pct"),
        pct(F.col("is_currency")).alias("currency_pct"),
        mean_ratio("arabic_ratio").alias("arabic_pct"),
        mean_ratio("english_ratio").alias("english_pct"),
    )


def weighted_median(nums: DataFrame, keys: list[str], value: str = "number", weight: str = "cnt") -> DataFrame:
    """Exact median of a weighted multiset per group, without one task per group.

    Distinct values are written once in (group, value) order; running counts
    come from a count per part and group (a table bounded by partitions
    x groups) plus a running sum inside each partition. The median is the
    mean of the values at ranks floor((n+1)/2) and floor(n/2)+1.
    """
    order = keys + [value]
    stored = stored_in_order(nums, order, "ordered_numbers")
    local = stored.withColumn("_run", F.sum(weight).over(
        Window.partitionBy("_part", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)))
    per_part = stored.groupBy("_part", *keys).agg(F.sum(weight).alias("_w"))
    offsets = running_offsets(per_part, "_part", "_w", "_off", within=keys).drop("_w")
    totals = per_part.groupBy(*keys).agg(F.sum("_w").alias("_n"))
    cum = local.join(offsets, ["_part", *keys]).join(totals, keys).select(
        *keys, value, (F.col("_off") + F.col("_run")).alias("_cum"), "_n")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return cum.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value))))
         / 2).alias("median_value"))


def numeric_stats(classified: DataFrame) -> DataFrame:
    """Mean, exact median and population standard deviation of parseable numbers.

    The distinct numbers of a column carry their counts, so the exact median
    comes from running counts over distinct values (``weighted_median``), and the variance
    is taken around the exact mean (second pass over the small per-column
    table) rather than from raw power sums.
    """
    keys = ["table_name", "column_name", "ordinal"]
    nums = classified.where(~F.col("null_like") & F.col("number").isNotNull()).select(
        *keys, "number", "cnt"
    )
    nums = nums.groupBy(*keys, "number").agg(F.sum("cnt").alias("cnt"))
    first = nums.groupBy(*keys).agg(
        F.sum("cnt").cast("bigint").alias("numeric_count"),
        (F.sum(F.col("number") * F.col("cnt")) / F.sum("cnt")).alias("mean_value"),
    )
    first = first.join(weighted_median(nums, keys), keys, "left")
    spread = nums.join(first.select(*keys, "mean_value"), keys).groupBy(*keys).agg(
        F.sqrt(F.sum(F.pow(F.col("number") - F.col("mean_value"), 2) * F.col("cnt")) / F.sum("cnt")).alias("stddev_value")
    )
    cols = classified.select(*keys).distinct()
    return cols.join(first, keys, "left").join(spread, keys, "left").select(
        *keys,
        F.coalesce(F.col("numeric_count"), F.lit(0)).cast("bigint").alias("numeric_count"),
        "mean_value", "median_value",
        F.when(F.col("numeric_count") == 1, F.lit(0.0)).otherwise(F.col("stddev_value")).alias("stddev_value"),
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
          buckets: int = 1024, bucket_key: Column | None = None) -> DataFrame:
    """Rows ranked 1..k per group, computed in two stages.

    A group may hold billions of rows (a unique column), so ranking all of
    it in one window task would not scale. Stage one ranks within
    ``buckets`` hash slices of each group and keeps k per slice; stage two
    ranks the at most ``k * buckets`` survivors per group.
    """
    key = bucket_key if bucket_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    sliced = df.withColumn("_slice", F.pmod(key, F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    local = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def top_values(classified: DataFrame, k: int = 10, samples: int = 5) -> DataFrame:
    """Most frequent non-null-like values per column, ties by code-point order."""
    vals = classified.where(~F.col("null_like")).select("table_name", "column_name", "ordinal", "value", "cnt")
    ranked = top_k(vals, ["table_name", "column_name"], [F.col("cnt").desc(), F.col("value").asc()], k,
                   bucket_key=F.xxhash64("value"))
    return ranked.select(
        "table_name", "column_name", "ordinal", F.col("rank").cast("int").alias("rank"), "value",
        F.col("cnt").cast("bigint").alias("count"), (F.col("rank") <= samples).alias("is_sample"),
    )


def physical_types(classified: DataFrame) -> DataFrame:
    """Physical type per column with class counts and confidence.

    '0'/'1' count as boolean unless the column holds another number; words
    such as yes and no don't matter. The winner is the most
    frequent class, ties going to the class seen first in source order.
    """
    keys = ["table_name", "column_name", "ordinal"]
    vals = classified.where(~F.col("null_like"))
    per_col = classified.groupBy(*keys).agg(
        _w(~F.col("null_like") & F.col("base_class").isin("integer", "float")).alias("_non01"),
        F.max(F.when(~F.col("null_like"), F.col("length"))).alias("_max_len"),
    )
    cls = vals.join(per_col, keys).withColumn(
        "class",
        F.when(F.col("base_class") == "01",
               F.when(F.col("_non01") == 0, F.lit("boolean")).otherwise(F.lit("integer")))
        .otherwise(F.col("base_class")),
    )
    by_class = cls.groupBy(*keys, "class").agg(
        F.sum("cnt").alias("n"), F.min("first_pos").alias("first_pos")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("first_pos").asc())
    winner = by_class.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *keys, F.col("class").alias("winner"), F.col("n").alias("winner_n")
    )
    counts = by_class.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(0)).cast("bigint").alias(f"n_{c}")
          for c in PHYSICAL_CLASSES],
        F.sum("n").alias("_values"),
    )
    out = per_col.join(counts, keys, "left").join(winner, keys, "left")
    ptype = (
        F.when(F.col("winner").isNull(), F.lit("unknown"))
        .when((F.col("winner") == "integer") & (F.col("n_float") > 0), F.lit("decimal"))
        .when((F.col("winner") == "string") & (F.col("_max_len") > 255), F.lit("text"))
        .otherwise(F.col("winner"))
    )
    return out.select(
        *keys, ptype.alias("physical_type"),
        F.when(F.col("_values") > 0, F.col("winner_n") / F.col("_values")).otherwise(0.0).alias("confidence"),
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in PHYSICAL_CLASSES],
    )


def name_semantic(name: Column, uniqueness: Column) -> Column:
    """Semantic type decided by the column name alone, or NULL."""
    n = F.lower(T.normalize_text(name, for_identifier=True))
    out = None
    for sem, words in SEMANTIC_NAME_RULES:
        hit = reduce(lambda a, b: a | b, [n.contains(w) for w in words])
        if sem == "id":
            hit = hit & (uniqueness >= 0.9)
        out = F.when(hit, F.lit(sem)) if out is None else out.when(hit, F.lit(sem))
    return out


def is_id_name(name: Column) -> Column:
    """Identifier-like name: contains an id token or ends in 'id'."""
    n = F.lower(name)
    return reduce(lambda a, b: a | b, [n.contains(t) for t in ID_NAME_TOKENS]) | n.endswith("id")


def decided_by_name(sources: list[ProfileSource]) -> set[tuple[str, str]]:
    """Columns whose name alone fixes the meaning, whatever their values.

    The names are schema metadata (a few hundred rows at most); a name whose
    first keyword hit is the 'id' group still depends on uniqueness and is
    not listed.
    """
    spark = sources[0].df.sparkSession
    names = spark.createDataFrame([(s.table_name, c) for s in sources for c in s.columns],
                                  "table_name string, column_name string")
    hits = names.select("table_name", "column_name",
                        name_semantic(F.col("column_name"), F.lit(1.0)).alias("s"),
                        name_semantic(F.col("column_name"), F.lit(0.0)).alias("s0"))
    return {(r["table_name"], r["column_name"]) for r in hits.collect()
            if r["s"] is not None and r["s"] == r["s0"]}


def leading_values(sources: list[ProfileSource], n: int = 200,
                   skip: set[tuple[str, str]] | None = None) -> DataFrame:
    """The first ``n`` non-null-like values of each column in source order.

    Each column is a distributed top-n by position (TakeOrderedAndProject
    keeps n rows per task), so no column is gathered into one task. Columns
    in ``skip`` (decided by their names) are not scanned.
    """
    parts = []
    skip = skip or set()
    for src in sources:
        for i, c in enumerate(src.columns):
            if (src.table_name, c) in skip:
                continue
            v = F.col(c).cast("string")
            rows = src.df.select(_position(src.df, src.order).alias("pos"), v.alias("value"))
            rows = rows.where(F.col("value").isNotNull() & ~P.null_like_norm(T.normalize_text(F.col("value"))))
            top = rows.orderBy("pos").limit(n)
            parts.append(top.select(F.lit(src.table_name).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit(i + 1).alias("ordinal"), "value"))
    return reduce(DataFrame.unionByName, parts)


def semantic_types(sources: list[ProfileSource], profiles: DataFrame, sample: int = 200) -> DataFrame:
    """Business meaning per column: name keywords first, then leading values."""
    keys = ["table_name", "column_name", "ordinal"]
    lead = leading_values(sources, sample, decided_by_name(sources))
    v = T.strip_ws(F.col("value"))
    norm = T.normalize_text(F.col("value"))

    def share(cond: Column) -> Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    shares = lead.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lead"),
        share(v.rlike(EMAIL_RE)).alias("s_email"),
        share(v.rlike(URL_RE)).alias("s_url"),
        share(v.rlike(PHONE_RE)).alias("s_phone"),
        share(v.rlike(NATIONAL_ID_RE)).alias("s_nid"),
        share(P.looks_percentage_norm(norm)).alias("s_pct"),
        share(P.looks_number_norm(norm)).alias("s_num"),
        share(P.looks_date_norm(norm)).alias("s_date"),
        share(P.parse_boolean_norm(norm).isNotNull()).alias("s_bool"),
    )
    u = F.col("uniqueness_ratio")
    by_values = (
        F.when(F.coalesce(F.col("n_lead"), F.lit(0)) == 0, F.lit("unknown"))
        .when(F.col("s_email") >= 0.8, F.lit("email"))
        .when(F.col("s_url") >= 0.8, F.lit("url"))
        .when(F.col("s_phone") >= 0.8, F.lit("phone"))
        .when(F.col("s_nid") >= 0.8, F.lit("national_id"))
        .when(F.col("s_pct") >= 0.7, F.lit("percentage"))
        .when(F.col("s_num") >= 0.9, F.when((u > 0) & (u < 0.95), F.lit("amount")).otherwise(F.lit("quantity")))
        .when(F.col("s_date") >= 0.8, F.lit("date"))
        .when(F.col("s_bool") >= 0.9, F.lit("boolean"))
        .when(u < 0.1, F.lit("category"))
        .otherwise(F.lit("unknown"))
    )
    prof = profiles.select(*keys, "uniqueness_ratio")
    # one row per profiled column: bounded by the schemas, not the data
    joined = prof.join(F.broadcast(shares), keys, "left")
    return joined.select(
        *keys, F.coalesce(name_semantic(F.col("column_name"), u), by_values).alias("semantic_type")
    )


def table_profiles(sources: list[ProfileSource], profiles: DataFrame) -> DataFrame:
    """Rows, columns, duplicate rows, empty rows and candidate keys per table."""
    parts = []
    for src in sources:
        cols = [F.col(c) for c in src.columns]
        empty = reduce(lambda a, b: a & b, [F.coalesce(c.cast("string"), F.lit("")) == "" for c in cols])
        # Rows are compared through their SHA-1 record hash (NULL kept apart
        # from ''), so the shuffle carries 40 characters per row instead of
        # the whole row with its long notes.
        keyed = src.df.select(record_hash([c.cast("string") for c in cols]).alias("_h"), empty.alias("empty"))
        per_group = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("n"), F.first("empty").alias("empty"))
        parts.append(per_group.agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).cast("bigint").alias("empty_row_count"),
        ).select(F.lit(src.table_name).alias("table_name"), F.lit(len(src.columns)).alias("column_count"), "*"))
    counts = reduce(DataFrame.unionByName, parts)
    keys = profiles.where((F.col("uniqueness_ratio") >= 0.99) & (F.col("null_percentage") < 1)).groupBy(
        "table_name").agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_k"))
    return counts.join(keys, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("column_count").cast("int").alias("column_count"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_row_count"),
        F.coalesce(F.col("empty_row_count"), F.lit(0)).cast("bigint").alias("empty_row_count"),
        F.coalesce(F.transform("_k", lambda s: s["column_name"]), F.array().cast("array<string>")).alias("candidate_keys"),
    )


def classify_tables(types: DataFrame, profiles: DataFrame, rows: DataFrame) -> DataFrame:
    """fact / dim / bridge / flat from semantic types, uniqueness and size.

    ``types`` has (table_name, column_name, semantic_type); ``rows`` has
    (table_name, row_count).
    """
    t = types.join(profiles.select("table_name", "column_name", "uniqueness_ratio"), ["table_name", "column_name"])
    idn = is_id_name(F.col("column_name"))
    sem = F.col("semantic_type")
    agg = t.groupBy("table_name").agg(
        F.count(F.when(sem.isin("amount", "quantity", "percentage") & ~idn, 1)).cast("int").alias("n_measures"),
        F.count(F.when(sem.isin("date", "datetime"), 1)).cast("int").alias("n_dates"),
        F.count(F.when((sem == "id") | idn, 1)).cast("int").alias("n_ids"),
        F.max(F.when(F.col("uniqueness_ratio") >= 0.99, 1).otherwise(0)).alias("_has_key"),
    )
    j = agg.join(rows, "table_name")
    cls = (
        F.when((F.col("n_measures") >= 1) & (F.col("n_dates") >= 1) & (F.col("n_ids") >= 2)
               & (F.col("row_count") > 100), F.lit("fact"))
        .when((F.col("_has_key") == 1) & (F.col("row_count") <= 50000) & (F.col("n_measures") == 0), F.lit("dim"))
        .when((F.col("n_ids") >= 2) & (F.col("n_measures") == 0) & (F.col("n_dates") == 0), F.lit("bridge"))
        .otherwise(F.lit("flat"))
    )
    return j.select("table_name", F.col("row_count").cast("bigint").alias("row_count"),
                    "n_measures", "n_dates", "n_ids", cls.alias("class"))
